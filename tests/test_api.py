"""Smaller public building blocks: column-name normalisation, evolving appends, catalog reads,
announcement de-duplication in batch."""

import pytest

from support import compare, data_dir
from trendlake.operators.categories import normalize_column_names
from trendlake.operators.events import decode_object_events, distinct_announcements
from trendlake.plans import inputs
from trendlake.plans import reference_sql as R
from trendlake.sinks.writers import write_evolving_table
from trendlake.sources.tables import read_catalog_table


def test_normalize_column_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`snippet.channelId` int, `snippet.title` int, kind int")
    assert normalize_column_names(df).columns == ["snippet_channel_id", "snippet_title", "kind"]
    clash = spark.createDataFrame([(1, 2)], "`snippet.channelId` int, `snippet.channel_id` int")
    with pytest.raises(ValueError):
        normalize_column_names(clash)


def test_evolving_append_and_catalog_read(spark, tmp_path):
    path = str(tmp_path / "t")
    write_evolving_table(spark.createDataFrame([("US", 1)], "region string, a int"), "tl_api.t", path, ["region"])
    write_evolving_table(spark.createDataFrame([("CA", 2, 0.5)], "region string, a int, b double"), "tl_api.t", path,
                         ["region"])
    rows = sorted(tuple(r) for r in read_catalog_table(spark, "tl_api.t").select("region", "a", "b").collect())
    assert rows == [("CA", 2, 0.5), ("US", 1, None)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_batch_announcements_match_reference(spark, sf):
    base = data_dir(sf)
    ok, msg = compare(distinct_announcements(decode_object_events(inputs.events(spark, base))), base,
                      R.STREAM_LANDING_EVENTS_SQL)
    assert ok, msg
