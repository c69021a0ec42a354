SELECT domain, item AS src, other_item AS dst, weight FROM neighbors WHERE item < other_item
