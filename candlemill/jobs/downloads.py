"""Build a feature table directly from raw per-ticker downloads."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from candlemill.operators.bars import get_current_bars
from candlemill.operators.features import build_features
from candlemill.operators.ingest import parse_downloads
from candlemill.operators.validation import require_valid
from candlemill.runtime import materialize, scratch_scope
from candlemill.schemas import DOWNLOAD_ORDER
from candlemill.sources.feeds import read_download_folder
from candlemill.sources.table import ParquetTable

log = logging.getLogger(__name__)


@scratch_scope()
def build_from_downloads(downloads: DataFrame | str, table: ParquetTable) -> DataFrame:
    """Overwrite ``table`` with features built from ``downloads``, a DataFrame or directory path.

    Each ticker's files are combined into one series, keeping the latest download per date. Returns
    ``rows_written`` per ticker. Raises ``BatchRejected`` without writing if the bars fail
    validation. The checks only use bar columns, so they run before the indicators are computed.
    """
    if isinstance(downloads, str):
        downloads = read_download_folder(table.spark, downloads)
    bars = materialize(
        get_current_bars(parse_downloads(downloads), DOWNLOAD_ORDER, read_once=True)
    )
    validation = require_valid(bars)
    table.overwrite(build_features(bars, table.schema.names))
    log.info(
        "wrote %d rows of %d tickers to %s",
        validation.row_count,
        validation.ticker_count,
        table.path,
    )
    return table.read().groupBy("ticker").agg(count("*").alias("rows_written"))
