"""Dataset configuration: source and target domains, like-count thresholds, and folds."""

from dataclasses import dataclass, replace

# Star rating scale. A review is positive when its rating is above NEUTRAL_RATING.
MIN_RATING = 1
NEUTRAL_RATING = 3
MAX_RATING = 5

# Users in this bin are held out for validation; likes in this split are held out for testing.
VALIDATION_BIN = 0
TEST_SPLIT = 0

# The ``kind`` value for customers in dictionaries and graphs. Products use their domain's ``item``.
CUSTOMER = "customer"


@dataclass(frozen=True)
class Domain:
    """Configuration for a product domain. Column names are derived from ``name`` and ``item``.

    A customer is dense in the domain if they like between ``min_likes`` and ``max_likes`` products,
    inclusive. Products liked by fewer than ``min_users`` customers are filtered out first.
    """

    name: str
    item: str
    min_likes: int
    max_likes: int
    min_users: int = 1

    def __post_init__(self) -> None:
        if not (self.name.isidentifier() and self.item.isidentifier()):
            raise ValueError(
                f"{self.name!r} and {self.item!r} must be usable in column names"
            )
        if not 1 <= self.min_likes <= self.max_likes:
            raise ValueError(f"{self.name}: need 1 <= min_likes <= max_likes")

    @property
    def ids(self) -> str:
        return f"{self.item}_ids"

    @property
    def indexes(self) -> str:
        return f"{self.item}_id_indexes"

    @property
    def count(self) -> str:
        return f"{self.name}_count"

    @property
    def negatives(self) -> str:
        return f"negative_{self.name}"


@dataclass(frozen=True)
class DatasetSpec:
    """Dataset definition: source and target domains, seed, and user bin and like split counts."""

    source: Domain
    target: Domain
    seed: int = 1
    bins: int = 10
    splits: int = 10

    def __post_init__(self) -> None:
        kinds = {CUSTOMER, self.source.item, self.target.item}
        if self.source.name == self.target.name or len(kinds) < 3:
            raise ValueError("the two domains need names and item words of their own")
        if min(self.bins, self.splits) < 1:
            raise ValueError("bins and splits must be at least 1")

    @property
    def domains(self) -> tuple[Domain, Domain]:
        return self.source, self.target


BOOKS = Domain("books", "book", min_likes=12, max_likes=55)
MUSIC = Domain("music", "music", min_likes=9, max_likes=33)

# Includes all products, regardless of popularity.
STANDARD = DatasetSpec(BOOKS, MUSIC)

# Includes only popular products, which gives a much smaller catalogue to train on.
PRUNED = DatasetSpec(
    replace(BOOKS, min_likes=10, min_users=100),
    replace(MUSIC, min_likes=10, min_users=80),
)

# Default bounds on a customer's review count in each category of a pair. Can be overridden per run.
MINIMUM_REVIEWS = 3
MAXIMUM_REVIEWS = 50
