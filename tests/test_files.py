"""Raw CSV files written by the ingest read back to the same values; landed documents load whole."""

import json

from hypothesis import given, settings, strategies as st

from trendlake.schemas import RAW_VIDEO_COLUMNS
from trendlake.sinks.writers import write_category_documents, write_raw_videos
from trendlake.sources.files import read_landed_documents, read_raw_videos

# Values as the ingest writes them: no newline and no double quote. NUL is left out: the CSV
# reader drops it at the end of a line.
safe_text = st.text(alphabet=st.characters(blacklist_characters='\n"\x00', blacklist_categories=("Cs",)),
                    max_size=12)


def test_raw_csv_round_trip(spark, tmp_path):
    counter = iter(range(10_000))

    @settings(max_examples=8, deadline=None)
    @given(st.lists(st.tuples(*[safe_text] * len(RAW_VIDEO_COLUMNS)), min_size=1, max_size=6))
    def check(rows):
        path = str(tmp_path / f"csv{next(counter)}")
        df = spark.createDataFrame([r + ("US",) for r in rows], ", ".join(f"`{c}` string" for c in RAW_VIDEO_COLUMNS + ["region"]))
        write_raw_videos(df, path)
        back = read_raw_videos(spark, path).select(*RAW_VIDEO_COLUMNS).collect()
        assert sorted(tuple(r) for r in back) == sorted(rows)

    check()


def test_regions_without_rows_keep_their_files(spark, tmp_path):
    path = str(tmp_path / "raw")
    cols = ", ".join(f"`{c}` string" for c in RAW_VIDEO_COLUMNS + ["region"])
    first = [tuple(["a"] * 16) + ("US",), tuple(["b"] * 16) + ("CA",)]
    write_raw_videos(spark.createDataFrame(first, cols), path)
    write_raw_videos(spark.createDataFrame([tuple(["c"] * 16) + ("US",)], cols), path)
    got = sorted(r["video_id"] for r in read_raw_videos(spark, path).collect())
    assert got == ["b", "c"]


def test_documents_round_trip(spark, tmp_path):
    path = str(tmp_path / "docs")
    pretty = json.dumps({"items": [{"id": "1"}]}, indent=2)
    write_category_documents(spark.createDataFrame([("US", pretty), ("GB", "{}")], "region string, body string"), path)
    docs = {r["path"].split("region=")[1].split("/")[0]: r["body"] for r in read_landed_documents(spark, path).collect()}
    assert {k: v.rstrip("\n") for k, v in docs.items()} == {"US": pretty, "GB": "{}"}


def test_compact_documents_are_indented_and_broken_ones_kept(spark, tmp_path):
    path = str(tmp_path / "docs")
    # Made-up documents: Unicode, a null, half a character, and a cut-off text.
    bodies = {"US": '{"items":[{"id":"1","snippet":{"title":"Músicas ☂","x":null}}]}', "CA": '{"a":"\\ud83d"}',
              "GB": '{"items": ['}
    write_category_documents(spark.createDataFrame(list(bodies.items()), "region string, body string"), path)
    docs = {r["path"].split("region=")[1].split("/")[0]: r["body"].rstrip("\n")
            for r in read_landed_documents(spark, path).collect()}
    assert docs["US"] == json.dumps(json.loads(bodies["US"]), indent=2, ensure_ascii=False)
    assert json.loads(docs["CA"]) == json.loads(bodies["CA"])
    assert docs["GB"] == bodies["GB"]
