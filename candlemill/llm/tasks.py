"""Run NumPy kernels over text in Spark tasks with bounded memory usage."""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.llm.arrays import chunk_slices

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Account for per-row kernel memory overhead, so a chunk cannot hold unlimited empty texts.
_ROW_BYTES = 64


def text_or_empty(text: Column | str = "text") -> Column:
    """Sanitize text for kernels: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices of about ``chunk_bytes`` each. A text is never split, even if it is larger."""
    return chunk_slices(pc.binary_length(texts).to_numpy() + _ROW_BYTES, chunk_bytes)


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to a text column as an Arrow UDF. Other columns never leave the JVM."""
    _limit_arrow_batch_size(SparkSession.active())

    @arrow_udf(return_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [kernel(texts[chunk]) for chunk in chunk_texts(texts, chunk_bytes)]
            )
        pa.default_memory_pool().release_unused()

    return apply_kernel(text_or_empty(text))


def map_chunks(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], dict], output_schema: str
) -> DataFrame:
    """Map each chunk of ``df`` to output columns with ``kernel``. ``text`` must not be null."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(output_schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                yield pa.RecordBatch.from_pydict(kernel(batch[chunk]), arrow_schema)

    return df.mapInArrow(apply_kernel, output_schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures it.

    Each task holds several off-heap copies of a batch, which is costly at Spark's 64 MB default.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, which may not be installed on executors."""
    return spark.sparkContext.broadcast(_PickledByValue(cloudpickle.dumps(value)))


class _PickledByValue:
    def __init__(self, pickled: bytes):
        self.pickled = pickled

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing ``key``, independently of partitioning.

    A map-side filter on the hash passes about twice ``max_rows`` rows to the final sort, regardless
    of the number of tasks.
    """
    normalized_hash = pmod(xxhash64(key, lit(seed)), lit(1 << 52)) / (1 << 52)
    threshold = (2 * max_rows + 100) / max(1, df.count())
    return (
        df.where(normalized_hash < threshold).orderBy(normalized_hash).limit(max_rows)
    )
