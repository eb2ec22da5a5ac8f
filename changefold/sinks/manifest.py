"""The JSON manifest that lists the data folders of each table in a warehouse version."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any


@dataclass(frozen=True)
class Part:
    """One data folder of a table. For a range partition, ``key_range`` holds the minimum and maximum key."""

    folder: str
    rows: int
    key_range: Sequence[int | None] | None = None


@dataclass(frozen=True)
class Table:
    """A table's layout and data folders. ``key`` is the column used for range partitioning on rewrite."""

    schema: dict
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    key: str | None = None
    parts: Sequence[Part] = ()

    @property
    def row_count(self) -> int:
        """The total number of rows across all parts."""
        return sum(part.rows for part in self.parts)

    def with_parts(
        self, added: Sequence[Part] = (), removed: Sequence[Part] = ()
    ) -> Table:
        """Return a copy of the table with the given parts added and removed. Empty parts are dropped."""
        removed_folders = {part.folder for part in removed}
        return replace(
            self,
            parts=[
                part
                for part in (*self.parts, *added)
                if part.rows and part.folder not in removed_folders
            ],
        )


@dataclass(frozen=True)
class Manifest:
    """The tables in one version, plus ``marks``: small JSON metadata values committed with them."""

    tables: dict[str, Table] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    def to_json(self) -> str:
        """Serialize the manifest to JSON."""
        return json.dumps(asdict(self), indent=1)

    @staticmethod
    def from_json(text: str) -> Manifest:
        """Deserialize a manifest produced by :meth:`to_json`."""
        parsed = json.loads(text)
        tables = {
            name: Table(**entry | {"parts": [Part(**part) for part in entry["parts"]]})
            for name, entry in parsed["tables"].items()
        }
        return Manifest(tables, parsed["marks"])
