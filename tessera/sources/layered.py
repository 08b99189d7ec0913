"""A keyed Parquet table that grows by layers, for merges that count once.

Merging a portion writes only the portion's own partial results, as a new
layer beside the earlier ones.  Readers combine the layers, so ``combine`` must
give the same rows whatever the order and grouping in which it is applied.

A layer is a folder ``layer-<first>-<last>`` named by the numbers of the
portions in it.  After each merge the newest layers become one, for as long as
the next older one is at most twice their size.  So a small portion leaves
large old layers alone, the number of layers stays logarithmic, and a row is
rewritten a logarithmic number of times.

Every layer also holds the tags of its portions.  A tag arrives together with
its rows in one rename, so a portion that is replayed or run again after a stop
is never counted twice.  Two writers cannot both commit the same number: the
later one fails and changes nothing.

Layers that a wider one has replaced stay, as readers may still be using them;
``replaced`` names them for whoever cleans up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import files

Span = tuple[int, int]


class LayeredTable:
    def __init__(self, spark: SparkSession, path: str, schema, combine: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.combine = spark, path.rstrip("/"), schema, combine

    def _folder(self, span: Span) -> str:
        return f"{self.path}/layer-{span[0]:09d}-{span[1]:09d}"

    def _stored(self) -> list[Span]:
        names = [n.split("-") for n in files.list_names(self.spark, self.path) if n.startswith("layer-")]
        return [(int(first), int(last)) for _, first, last in names]

    def _layers(self) -> list[Span]:
        """The widest layers that cover every portion once, oldest first."""
        chosen: list[Span] = []
        for span in sorted(self._stored(), key=lambda s: (s[0], -s[1])):
            if span[0] == (chosen[-1][1] + 1 if chosen else 0):
                chosen.append(span)
        return chosen

    def layers(self) -> list[str]:
        """Folders that a reader combines, oldest first."""
        return [self._folder(s) for s in self._layers()]

    def replaced(self) -> list[str]:
        """Folders whose portions a wider layer holds too."""
        return [self._folder(s) for s in sorted(set(self._stored()) - set(self._layers()))]

    def _rows(self, spans: list[Span]) -> DataFrame:
        rows = self.spark.read.schema(self.schema).parquet(*[f"{self._folder(s)}/rows" for s in spans])
        return self.combine(rows) if len(spans) > 1 else rows

    def _tags(self, spans: list[Span]) -> DataFrame:
        return self.spark.read.schema("tag string").parquet(*[f"{self._folder(s)}/tags" for s in spans])

    def read(self) -> DataFrame:
        """The combined rows of all portions; empty before the first merge."""
        spans = self._layers()
        return self._rows(spans) if spans else self.spark.createDataFrame([], self.schema)

    def has(self, tag: str) -> bool:
        """Whether the portion with this tag has been merged."""
        spans = self._layers()
        return bool(spans) and not self._tags(spans).filter(F.col("tag") == tag).isEmpty()

    def _write(self, span: Span, rows: DataFrame, tags: DataFrame) -> None:
        def write(staging: str) -> None:
            rows.write.parquet(f"{staging}/rows")
            tags.coalesce(1).write.parquet(f"{staging}/tags")

        files.committed_write(self.spark, self._folder(span), write)

    def merge(self, rows: DataFrame, tag: str) -> bool:
        """Add a portion's partial results; False, without reading ``rows``, if its tag is there already."""
        if self.has(tag):
            return False
        spans = self._layers()
        number = spans[-1][1] + 1 if spans else 0
        self._write((number, number), rows, self.spark.range(1).select(F.lit(tag).alias("tag")))
        self._join_newest([*spans, (number, number)])
        return True

    def _join_newest(self, spans: list[Span]) -> None:
        size, start = files.total_bytes(self.spark, self._folder(spans[-1])), len(spans) - 1
        while start and (older := files.total_bytes(self.spark, self._folder(spans[start - 1]))) <= 2 * size:
            size, start = size + older, start - 1
        if joined := spans[start:-1]:
            joined.append(spans[-1])
            self._write((joined[0][0], joined[-1][1]), self._rows(joined), self._tags(joined))
