"""Which loads of a warehouse have begun to append rows, and which have ended.

Spark moves a job's output files into place one by one.  A load that stops
in between leaves some rows of a statement behind.  Each load therefore notes
that it begins, once its checked files are staged, and that it has ended.  The
next load completes those that began and never ended.
"""

from __future__ import annotations

from dataclasses import dataclass

from fundlake.plans.warehouse import Warehouse
from fundlake.sources.storage import create_marker, exists, names_in


@dataclass(frozen=True)
class LoadLog:
    wh: Warehouse

    def _path(self, state: str, run: str = "") -> str:
        return self.wh.path(f"load_log/{state}/{run}".rstrip("/"))

    def begin(self, run: str) -> None:
        create_marker(self.wh.spark, self._path("begun", run))

    def end(self, run: str) -> None:
        create_marker(self.wh.spark, self._path("ended", run))

    def has_ended(self, run: str) -> bool:
        return exists(self.wh.spark, self._path("ended", run))

    def stopped(self) -> list[str]:
        """Loads that began and didn't end."""
        ended = set(names_in(self.wh.spark, self._path("ended")))
        return [run for run in names_in(self.wh.spark, self._path("begun")) if run not in ended]
