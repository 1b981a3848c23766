"""The data model: a run and the three kinds of record it ingests."""

from __future__ import annotations

from dataclasses import dataclass

# A run is one extraction of one channel; `workflow` is its opaque request id.
RUN = ("channel", "workflow")

# How often each channel is extracted, and the time zone of that schedule.
HARVEST_PERIOD_DAYS = 7
SCHEDULE_ZONE = "Asia/Tokyo"


class RunRejectedError(RuntimeError):
    """Raised when a job's single requested run cannot be published. Its reports and log are already written."""

    def __init__(self, correlation_id: str, reason: str):
        super().__init__(f"Run {correlation_id} was rejected: {reason}.")
        self.correlation_id = correlation_id


@dataclass(frozen=True, eq=False)
class RecordKind:
    """A kind of landed record: its fields in file order, and whether it requires a timestamp."""

    name: str
    fields: dict[str, str]
    needs_time: bool

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {sql_type}" for name, sql_type in self.fields.items())

    @property
    def required(self) -> list[str]:
        """Columns that must be non-null for a row to pass cleaning."""
        return [self.id_column, "published_at"] if self.needs_time else [self.id_column]

    @property
    def processed_table(self) -> str:
        return f"processed_{self.name}"

    @property
    def processed_columns(self) -> list[str]:
        return [
            *RUN,
            *self.fields,
            *(["total_seconds"] if "duration" in self.fields else []),
        ]

    def fields_of_type(self, sql_type: str) -> list[str]:
        return [
            name for name, field_type in self.fields.items() if field_type == sql_type
        ]


CHANNEL = RecordKind(
    "channel",
    {
        "channel_id": "string",
        "channel_name": "string",
        "published_at": "string",
        "subscriber_count": "bigint",
        "total_views": "bigint",
        "video_count": "bigint",
    },
    needs_time=False,
)
VIDEO = RecordKind(
    "video",
    {
        "video_id": "string",
        "title": "string",
        "published_at": "string",
        "view_count": "bigint",
        "like_count": "bigint",
        "comment_count": "bigint",
        "duration": "string",
        "tags": "string",
    },
    needs_time=True,
)
COMMENT = RecordKind(
    "comment",
    {
        "video_id": "string",
        "comment_id": "string",
        "author_display_name": "string",
        "published_at": "string",
        "text_display": "string",
        "like_count": "bigint",
    },
    needs_time=True,
)

# The order in which a run's record kinds are ingested, validated and loaded.
KINDS = (CHANNEL, VIDEO, COMMENT)


def get_kind(name: str) -> RecordKind:
    kinds = {kind.name: kind for kind in KINDS}
    if name not in kinds:
        raise ValueError(f"No kind {name!r}; known kinds are {', '.join(kinds)}.")
    return kinds[name]
