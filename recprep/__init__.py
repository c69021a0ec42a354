"""Turn product reviews from two domains into training data for cross-domain recommenders."""

from recprep.config import PRUNED, STANDARD, DatasetSpec, Domain

__all__ = ["PRUNED", "STANDARD", "DatasetSpec", "Domain"]
