"""Random tables that satisfy only the input tables' constraints. All data, including malformed text, is synthetic.

Values are drawn from small pools so that ties, duplicates and orphaned ids are common.
"""

from __future__ import annotations

import json
import random
from datetime import datetime

from channelmill.model import CHANNEL, COMMENT, KINDS, VIDEO, RecordKind
from channelmill.operators.events import DEFAULT_BUCKET, TERMINAL_STATUSES
from tests.builders import (
    InputTables,
    at,
    channel_item,
    comment_item,
    completion,
    page,
    response,
    started_run,
    stored_object,
    video_item,
)

CHANNELS = ["c1", "c1", "c1", "C1", "007", "a b/c=d%20:é", "", "x{*}"]
WORKFLOWS = [f"w{n}" for n in range(14)] + ["W1", "1e5", "run/1 +%", "", "..", "実行"]
IDS = {
    CHANNEL: ["c1", "C1", "007", "", *(f"other{n}" for n in range(8))],
    VIDEO: ["hot"] * 12
    + ["V1", "", " v1", "é", "😀", "￮", "7", *(f"v{n}" for n in range(20))],
    COMMENT: ["", "M1", "8", *(f"m{n}" for n in range(70))],
}
VALID_TIMESTAMPS = [
    "2024-03-10T07:30:00Z",
    "2024-03-10T16:30:00+09:00",
    "2024-03-10 02:30:00",
    " 2023-12-31T23:59:59.9999999Z ",
    "2024-01-01T01:00:00+02:00",
    "2024-11-03T01:30:00.5-05:00",
    "2025-09-09T00:00:00Z",
    "2025-07-01",
    "2024-02",
    "2024",
    "1969-12-31T23:59:59.25Z",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2024-02-30T00:00:00Z",
    "24.12.2021",
    "1700000000000",
    "12:30:00",
    "2024\n",
    "today",
]
COUNTS = [None, 0, 0, -1, 1, 5, 5, 999, 1_000, 20_000, 3_000_000, 10**9, 10**17]
DURATIONS = [
    None,
    "",
    "PT",
    "P",
    "P1DT",
    "PT5",
    "1h2m",
    "P1M",
    "P2W",
    "P1W2D",
    "P1DT2H3M",
    "PT1.5S",
    "PT60S",
    "PT10M",
]
DURATIONS += [
    "PT1H",
    "PT1H1S",
    "PT4M13S",
    "PT4M13S\n",
    f"PT{'9' * 20}S",
    f"PT{'9' * 18}H",
    "PT٣S",
]
TAGS = [
    "a",
    "A ",
    " a",
    "b",
    "c",
    "",
    "\td",
    "É",
    "é",
    "é",
    "f g",
    "😀",
    "￮",
    "h",
    "i",
    "j",
    "k",
]
TEXTS = [
    None,
    "",
    " ",
    "plain",
    "Plain",
    'say "hi"\\',
    "two\r\nlines ",
    "日本語 😀",
    "<b>bold</b>\x00",
]
AUTHORS = [
    None,
    "",
    "@everywhere",
    "@everywhere",
    "@a",
    "@A",
    "@a ",
    *(f"@fan{n}" for n in range(14)),
]
MALFORMED_LINES = [
    "",
    "   ",
    "\t",
    "null",
    "7",
    '"text"',
    "[]",
    "upstream closed",
    "{",
    "{'video_id': 'v1'}",
]
TOKENS = [None, "", *(f"t{n}" for n in range(9))]


class AdversarialData:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.channel_of = {workflow: self.pick(CHANNELS) for workflow in WORKFLOWS}
        self.time_of = {workflow: self.moment() for workflow in WORKFLOWS}

    def fill(self, tables: InputTables) -> None:
        rows_by_table = {
            "channel_runs": self.started_runs(),
            **{f"landed_{kind.name}s": self.landed(kind) for kind in KINDS},
            "landing_lines": self.lines(),
            **{name: self.with_copies(rows) for name, rows in self.responses().items()},
            "bus_events": self.with_copies([self.event() for _ in range(70)]),
            "run_logs": self.with_copies([self.log_record(n) for n in range(500)]),
            "lake_objects": self.objects(),
        }
        for name, rows in rows_by_table.items():
            tables.add(name, *self.random.sample(rows, len(rows)))

    def mostly(
        self, default: object, *alternatives: object, chance: float = 0.1
    ) -> object:
        return self.pick(alternatives) if self.random.random() < chance else default

    def moment(self) -> datetime:
        """Return a timestamp at or near a day or week boundary in UTC or Tokyo time."""
        days = self.pick([0, 6, 7, 7, 13, 14, 21, 22, 28, 30, 60, 62, 63])
        return at(
            days=days, hours=self.pick([0, 0, 15]), microseconds=self.pick([0, 0, -1])
        )

    def instant(self) -> datetime:
        """Return a timestamp at or near an alarm window or timeout boundary."""
        return at(
            seconds=300 * self.random.randrange(12) * self.pick([1, 1, 5]),
            microseconds=self.pick([0, 0, 1, -1]),
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.sample(rows, len(rows) // 6)

    def some_workflows(self) -> list[str]:
        return self.random.sample(WORKFLOWS, len(WORKFLOWS) - 2)

    def started_runs(self) -> list[dict]:
        slugs = ["a-b", "a-b", "a_b", "A-B", "it's", "(all)", "", None]
        return [
            started_run(
                workflow,
                self.pick(slugs),
                channel=self.channel_of[workflow],
                started_at=self.moment(),
            )
            for workflow in self.some_workflows()
        ]

    def places(self, line_counts: list[int]) -> list[dict]:
        return [
            {
                "channel": self.mostly(
                    self.channel_of[workflow], *CHANNELS, chance=0.02
                ),
                "workflow": workflow,
                "line_no": line_no,
                "ingested_at": self.mostly(
                    self.time_of[workflow], self.moment(), chance=0.05
                ),
            }
            for workflow in self.some_workflows()
            for line_no in self.random.sample(range(1, 60), self.pick(line_counts))
        ]

    def fields(self, kind: RecordKind) -> dict:
        field_values = {
            "channel_id": self.mostly(self.pick(IDS[CHANNEL]), None),
            "video_id": self.mostly(
                self.pick(IDS[VIDEO]), None, "elsewhere" if kind is COMMENT else None
            ),
            "comment_id": self.mostly(self.pick(IDS[COMMENT]), None),
            "published_at": self.mostly(
                self.pick(VALID_TIMESTAMPS), *INVALID_TIMESTAMPS
            ),
            "duration": self.pick(DURATIONS),
            "tags": self.mostly(
                ",".join(self.random.choices(TAGS, k=self.pick([0, 1, 4, 12]))), None
            ),
            "author_display_name": self.pick(AUTHORS),
        }
        pools_by_type = {"bigint": COUNTS, "string": TEXTS}
        return {
            name: field_values.get(name, self.pick(pools_by_type[sql_type]))
            for name, sql_type in kind.fields.items()
        }

    def landed(self, kind: RecordKind) -> list[dict]:
        rows, fields = [], self.fields(kind)
        for metadata in self.places([1, 1, 2, 25] if kind is CHANNEL else [1, 12, 40]):
            fields = self.mostly(self.fields(kind), fields)
            rows.append({**metadata, **fields})
        return rows

    def lines(self) -> list[dict]:
        file_kinds = [(kind.name, kind) for kind in KINDS] + [("Video", VIDEO)]
        return [
            {**metadata, "kind": name, "line_text": self.line_text(kind)}
            for name, kind in file_kinds
            for metadata in self.places(
                [1, 1, 3] if name in ("channel", "Video") else [1, 20]
            )
        ]

    def line_text(self, kind: RecordKind) -> str:
        fields = self.fields(kind)
        for name in kind.fields_of_type("bigint"):
            fields[name] = self.mostly(
                fields[name], "7", "", 1.0, 1e30, False, 2**63, -(2**63), [1], {"a": 1}
            )
        fields[kind.id_column] = self.mostly(fields[kind.id_column], 7, 8)
        fields[self.pick(["extra", "LIKE_COUNT", "total_views ", "a.b"])] = self.pick(
            [None, True, [], {}, 1.5, 3, "x"]
        )
        sampled_fields = self.random.sample(
            sorted(fields.items()), len(fields) - self.mostly(0, 1)
        )
        text = json.dumps(dict(sampled_fields), ensure_ascii=self.pick([True, False]))
        mutations = [
            text[: self.random.randrange(len(text))],
            text + text,
            text + " x",
            f"[{text}]",
            f" {text} ",
            "{}",
        ]
        return self.mostly(text, *mutations, *MALFORMED_LINES, chance=0.15)

    def call(self, row: dict) -> dict:
        """Return the API response, occasionally with a response-level fault or a mismatched channel."""
        base_row = {
            **row,
            "channel": self.mostly(
                self.channel_of[row["workflow"]], "stray", chance=0.05
            ),
        }
        faults = [
            {"error_reason": "quota"},
            {"error_reason": ""},
            {"items": None},
            {"items": []},
            {"items": [None]},
        ]
        return {**base_row, **self.mostly({}, *faults, chance=0.05)}

    def responses(self) -> dict[str, list[dict]]:
        tables = {
            name: []
            for name in (
                "channel_responses",
                "playlist_pages",
                "video_responses",
                "comment_responses",
            )
        }
        for workflow in self.some_workflows():
            for _ in range(self.pick([1, 2])):
                items = [
                    channel_item(name, self.api_time(), viewCount=self.api_count(0.1))
                    for name in ("c1", None)
                ]
                tables["channel_responses"].append(self.call(response(workflow, items)))
        for workflow in self.some_workflows():
            page_tokens = [
                None,
                *self.random.sample(TOKENS[2:], self.pick([0, 1, 2, 7])),
            ]
            token_pairs = [
                *zip(
                    page_tokens,
                    [*page_tokens[1:], self.pick([None, "", self.pick(TOKENS)])],
                )
            ]
            for token, next_token in [
                *token_pairs,
                (self.pick(TOKENS), self.pick(TOKENS)),
            ][self.mostly(0, 1) :]:
                video_ids = self.random.choices(IDS[VIDEO], k=self.pick([0, 3, 9]))
                tables["playlist_pages"].append(
                    self.call(page(workflow, video_ids, token, next_token))
                )
                details = [
                    self.video_detail(self.mostly(video_id, *IDS[VIDEO]))
                    for video_id in video_ids
                ]
                tables["video_responses"].append(
                    self.call(response(workflow, details, page_token=token))
                )
            for video_id in self.random.choices(IDS[VIDEO], k=25):
                like_counts = [
                    self.mostly(1, None, chance=0.03)
                    for _ in range(self.pick([0, 2, 12]))
                ]
                items = [
                    comment_item(f"m{n}", likeCount=count)
                    for n, count in enumerate(like_counts)
                ]
                tables["comment_responses"].append(
                    self.call(response(workflow, items, video_id=video_id))
                )
        return tables

    def api_time(self) -> str:
        return self.mostly(self.pick(VALID_TIMESTAMPS[:3]), *INVALID_TIMESTAMPS[1:])

    def api_count(self, invalid_rate: float) -> str | None:
        valid_count = self.pick([None, "0", "9", "10", "010", "9" * 18])
        return self.mostly(
            valid_count, "", "-1", "1.0", "9" * 19, "7\n", "٣", chance=invalid_rate
        )

    def video_detail(self, video_id: str) -> dict:
        tags = self.pick([None, [], ["a,b", None, " c"], [""]])
        title = self.mostly(self.pick(TEXTS[1:]), None, chance=0.003)
        return video_item(
            video_id,
            self.api_count(0.005),
            title=title,
            publishedAt=self.api_time(),
            tags=tags,
        )

    def event(self) -> dict:
        workflow = self.pick([*WORKFLOWS, "never landed"])
        event = completion(workflow, self.instant())
        prefix = f"channel=c/workflow={workflow}"
        paths = [
            f"{prefix}/processed_data/",
            f"bucket/{prefix}/processed_data",
            "bucket/logs",
            "bucket/",
            "",
            None,
        ]
        faults = [{"processed_base_path": path} for path in paths] + [
            {name: None} for name in event["detail"]
        ]
        faults += [
            {"input_keys": ["a", None, "c"]},
            {"input_keys": ["a"]},
            {"artist_name_slug": "", "bucket_name": ""},
        ]
        event["detail"].update(self.mostly({}, *faults, chance=0.4))
        return {
            **event,
            **self.mostly(
                {},
                {"detail": None},
                {"source": "my-scraper "},
                {"detail_type": "Other"},
            ),
        }

    def log_record(self, log_id: int) -> dict:
        service = self.pick(["extract", "transform", "workflow"])
        messages = (
            ["started"] * 9 + [*TERMINAL_STATUSES]
            if service == "workflow"
            else ["started", "failed", "finished"]
        )
        return {
            "log_id": log_id,
            "logged_at": self.instant(),
            "service": service,
            "log_level": self.mostly(
                "INFO", "ERROR", "FATAL", "error", None, chance=0.3
            ),
            "correlation_id": self.mostly(
                self.pick(WORKFLOWS), None, "w1", "w1", chance=0.3
            ),
            "message": self.mostly(self.pick(messages), *TEXTS, chance=0.2),
            "extra": self.pick(
                [None, {"cause": self.pick(TEXTS), "object_key": self.pick(TEXTS)}]
            ),
        }

    def objects(self) -> list[dict]:
        subpaths = [f"raw_data/data_{kind.name}.json" for kind in KINDS] + [
            "",
            "dq_reports/video/a",
            "x/raw_data/a\nb",
        ]
        filenames = [
            "a.parquet",
            "b c.parquet",
            "_a.parquet",
            ".parquet",
            "t/0/a.parquet",
            "a.parquet\n",
            "a.PARQUET",
        ]
        subpaths += [
            f"processed_data/{table}/{name}"
            for table in ("processed_video", "")
            for name in filenames
        ]
        prefixes = [
            f"channel=c/workflow={workflow}{suffix}"
            for workflow in WORKFLOWS
            for suffix in ("", "", "-copy")
        ]
        keys = [f"{self.pick(prefixes)}/{self.pick(subpaths)}" for _ in range(400)] + [
            "logs/a",
            "logs",
            "/",
            "",
            *prefixes,
        ]
        locations = [(self.mostly("bucket", "spare"), key) for key in keys]
        expected_subpaths = [
            *subpaths[:3],
            *(f"processed_data/{kind.processed_table}/_SUCCESS" for kind in KINDS),
        ]
        for workflow, channel in self.channel_of.items():
            prefix = f"channel={channel}/workflow={workflow}"
            locations += [
                (self.mostly(DEFAULT_BUCKET, "spare"), f"{prefix}/{key}")
                for key in expected_subpaths
            ]
        sizes = [0, 7, 10**12]
        return [
            stored_object(key, bucket, self.moment(), self.pick(sizes))
            for bucket, key in dict.fromkeys(locations)
        ]
