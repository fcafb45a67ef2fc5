"""Sampling job that extracts a small random sample from a feed too large to inspect."""

import math
import posixpath

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rand

from clickloom.defaults import SPLIT_SEED
from clickloom.errors import InputError
from clickloom.operators.pinning import checkpoint
from clickloom.sources.storage import exists

# The sample is capped because a single task writes it to a single file.
MAX_SAMPLE_LINES = 1_000_000


def sample_lines(
    lines: DataFrame, n_lines: int, path: str, seed: int = SPLIT_SEED
) -> DataFrame:
    """Sample exactly ``n_lines`` rows, or all if there are fewer, and write their ``raw_line``.

    Sampling is uniform and includes blank and malformed lines. Lines are written unchanged under
    ``path``, so other jobs can read the sample as a feed. The result is deterministic for the same
    files, settings and seed.
    """
    if not 0 <= n_lines <= MAX_SAMPLE_LINES:
        raise InputError(f"a sample can have from 0 to {MAX_SAMPLE_LINES} lines")
    output_dir = posixpath.join(path, "sample.json")
    if exists(lines.sparkSession, output_dir):
        raise InputError(f"{path} already holds a sample")

    # Take the rows with the smallest random values. Oversample by ten standard deviations so that
    # enough rows fall below the cutoff.
    cutoff = (n_lines + 10 * math.sqrt(n_lines) + 100) / max(lines.count(), 1)
    candidates_df = lines.withColumn("_lot", rand(seed)).where(col("_lot") < cutoff)
    sample_df = checkpoint(candidates_df.orderBy("_lot").limit(n_lines).drop("_lot"))
    sample_df.select("raw_line").write.text(output_dir)
    return sample_df
