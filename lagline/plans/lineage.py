"""Input fingerprints for detecting stale models.

A build tags each table it writes with a digest of that table's inputs. If the current inputs have
the same digest, the table can be read instead of recomputed.
"""

import hashlib
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from lagline.schemas import MAPPING_COLUMNS
from lagline.sinks.filesystem import Folder
from lagline.sinks.tables import list_commit_markers


def _digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:20]


class Lineage:
    """Input fingerprints for models, given the two raw table paths and the keyword mapping."""

    def __init__(
        self,
        spark: SparkSession,
        recalls: str,
        outbreaks: str,
        read_mapping: Callable[[], DataFrame],
    ):
        self._recalls, self._outbreaks = (
            (
                (list_commit_markers(folder), folder.signature())
                if folder.exists()
                else None
            )
            for folder in (Folder(spark, recalls), Folder(spark, outbreaks))
        )
        self._read_map = read_mapping

    @property
    def staged_outbreaks(self) -> str:
        """The mark of `bronze.stage_outbreaks`."""
        return _digest(self._outbreaks)

    @cached_property
    def matches(self) -> str:
        """The fingerprint for matches and marts. The mapping gets copied, so it is hashed by content."""
        mapping_hash = (
            self._read_map().agg(bit_xor(xxhash64(*MAPPING_COLUMNS))).first()[0]
        )
        return _digest(self._recalls, self._outbreaks, mapping_hash)
