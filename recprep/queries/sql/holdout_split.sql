SELECT customer_id, bin, if(bin = 0, 'validation', 'train_test') AS subset FROM dense
