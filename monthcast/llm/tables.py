"""Readers for the corpus tables in a data directory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32

from monthcast.sources.tables import Tables


class CorpusTables(Tables):
    """Corpus table reader. Schemas are inferred from the files, so extra columns are preserved."""

    @property
    def documents(self) -> DataFrame:
        """Corpus documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self.read("documents")

    @property
    def labels(self) -> DataFrame:
        """Labels for a subset of documents: ``doc_id`` and ``quality`` (1 for good, 0 for bad)."""
        return self.read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items that must be excluded from the training data: ``item_id`` and ``text``."""
        return self.read("benchmark")

    @property
    def pages(self) -> DataFrame:
        """Crawled pages: ``page_id``, ``url`` and ``html``."""
        return self.read("pages")


def is_held_out() -> Column:
    """Flag a deterministic 25% of documents, by id, to exclude from all training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
