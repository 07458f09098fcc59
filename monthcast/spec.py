"""The job spec, which defines the input's dimensions, measures and date column, and the forecast's target table."""

from __future__ import annotations

from dataclasses import dataclass

# The job adds these columns, so their names cannot be used for dimensions or measures.
RESERVED_NAMES = (
    "upload_date",
    "updated_at",
    "day_date",
    "mapped_from",
    "record_type",
    "anchor_day",
    "source_day",
    "modifier",
    "softener",
    "magnifier",
    "holiday_factor",
)


def _parse_names(text: str | None) -> tuple[str, ...]:
    normalized = (name.strip(" ").lower() for name in (text or "").split(","))
    return tuple(dict.fromkeys(name for name in normalized if name))


@dataclass(frozen=True)
class JobSpec:
    """Forecast job configuration. Column names are lowercase and match input columns case-insensitively.

    ``date_format`` is required only for date strings in a format other than ``yyyy-MM-dd`` or ``M/d/yyyy``.
    """

    dimensions: tuple[str, ...]
    measures: tuple[str, ...]
    date_column: str
    target_table: str
    date_format: str | None = None

    def __post_init__(self) -> None:
        required = ("dimensions", "measures", "date_column", "target_table")
        if missing := [name for name in required if not getattr(self, name)]:
            raise ValueError(f"the job spec names no {', '.join(missing)}")
        if conflicts := [
            name
            for name in (*self.dimensions, *self.measures)
            if name in RESERVED_NAMES
        ]:
            raise ValueError(
                f"rename {', '.join(conflicts)} in the extract: the job has columns of that name"
            )

    @classmethod
    def from_text(
        cls,
        dimensions: str | None,
        measures: str | None,
        date_column: str | None,
        target_table: str | None,
        date_format: str | None = None,
    ) -> JobSpec:
        """Build a spec from raw text fields. Column lists are split on commas and deduplicated."""
        return cls(
            _parse_names(dimensions),
            _parse_names(measures),
            (date_column or "").strip(" ").lower(),
            (target_table or "").strip(" "),
            date_format or None,
        )
