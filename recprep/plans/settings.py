"""Job settings, in increasing order of precedence: defaults, a JSON file, run arguments."""

import json
from dataclasses import dataclass, field, fields, replace
from pathlib import Path
from typing import Any

from recprep.config import MAXIMUM_REVIEWS, MINIMUM_REVIEWS, DatasetSpec


class JobError(ValueError):
    """Raised for an invalid job request, before any output is written."""


@dataclass(frozen=True)
class Settings:
    """Configuration for all jobs. Each job reads only the settings it needs.

    Attributes:
        output_path: The root folder for the job's output.
        store_path: The path to the reviews of all categories.
        category: The category to extract.
        source_domain: The source category of a pair.
        target_domain: The target category of a pair.
        minimum_reviews: The minimum review count per shared customer in each category of a pair.
        maximum_reviews: The maximum review count per shared customer in each category of a pair.
        requests_path: The path to a table of requested pairs.
        changes_path: The path to a change log of inserted, updated and deleted reviews.
        inputs: Review folders by domain name, for those not at ``<output_path>/<domain>``.
        source: :class:`recprep.Domain` field overrides for the dataset's source domain.
        target: :class:`recprep.Domain` field overrides for the dataset's target domain.
        seed: The random seed for all bins, splits and negatives.
        max_files: The maximum number of output files for the dense users.
        resume: Whether to reuse the completed stages of an interrupted run.
        spark: Spark configuration for the session created by the CLI.
    """

    output_path: str | None = None
    store_path: str | None = None
    category: str | None = None
    source_domain: str | None = None
    target_domain: str | None = None
    minimum_reviews: int = MINIMUM_REVIEWS
    maximum_reviews: int = MAXIMUM_REVIEWS
    requests_path: str | None = None
    changes_path: str | None = None
    inputs: dict[str, str] = field(default_factory=dict)
    source: dict[str, Any] = field(default_factory=dict)
    target: dict[str, Any] = field(default_factory=dict)
    seed: int = 1
    max_files: int | None = None
    resume: bool = False
    spark: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Load settings from a local JSON file."""
        return cls(**cls._known(json.loads(Path(path).read_text(encoding="utf-8"))))

    @classmethod
    def _known(cls, values: dict[str, Any]) -> dict[str, Any]:
        unknown = sorted(set(values) - {entry.name for entry in fields(cls)})
        if unknown:
            raise JobError(f"unknown settings: {', '.join(unknown)}")
        return values

    def override(self, **overrides: Any) -> "Settings":
        """Return a copy with the overrides applied, ignoring None, empty and zero values."""
        return replace(
            self, **{k: value for k, value in self._known(overrides).items() if value}
        )

    def require(self, *names: str) -> None:
        """Raise :class:`JobError` if a named setting is unset or is an empty path."""
        for name in names:
            value = getattr(self, name)
            if value is None or (name.endswith("_path") and not value):
                raise JobError(f"the setting {name} is required")

    def dataset(self, preset: DatasetSpec) -> DatasetSpec:
        """Return a copy of the preset with this run's seed and domain overrides applied."""
        return replace(
            preset,
            source=replace(preset.source, **self.source),
            target=replace(preset.target, **self.target),
            seed=self.seed,
        )
