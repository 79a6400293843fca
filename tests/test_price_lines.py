"""How often a price line is parsed."""

from tests.support import day
from tickerloom.columns import STUDY_PERIOD
from tickerloom.panel.cleaning import filter_to_period
from tickerloom.sources.price_files import REQUIRED_HEADERS, PriceFileBatch
from tickerloom.storage import materialize


def test_a_filter_on_the_key_does_not_split_a_line_again(spark, capsys):
    # These prices are made up for the test.
    texts = [
        ",".join(REQUIRED_HEADERS),
        "2024-01-01,A,1,2,3,4,5,6",
        "1970-01-01,A,1,2,3,4,5,6",
    ]
    lines = [(1, number, text) for number, text in enumerate(texts)]
    files = PriceFileBatch(
        spark.createDataFrame(lines, "file_id long, line_no long, line_text string")
    )
    rows = filter_to_period(
        files.typed_rows(materialize(files.validate())), STUDY_PERIOD
    )
    rows.explain("formatted")
    assert capsys.readouterr().out.count("regexp_extract_all") == 1
    assert [(it.ticker, it.trade_date, it.adj_close) for it in rows.collect()] == [
        ("A", day(0), 5)
    ]
