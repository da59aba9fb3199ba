"""Test amenity tokenization and categorization. All lists, valid or malformed, are synthetic."""

import pytest
from pyspark.sql import functions as F

from staylake import schemas
from staylake.operators.amenities import Categorizer
from tests.made_up import AMENITY_RULES, records, table, collect_sorted_tuples


@pytest.fixture(params=[1000, 0], ids=["in task", "joined"])
def categorizer(spark, request):
    rules_df = records(spark, schemas.AMENITY_RULES, AMENITY_RULES)
    return Categorizer(rules_df, max_rules_in_task=request.param)


@pytest.fixture
def lists(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    return lambda *texts: table(
        spark, "id int, amenities string", enumerate(texts)
    ).coalesce(1)


def test_lists_split_at_every_comma(categorizer, lists):
    amenities_df = lists(
        '["TV with Flix, News"]',
        '["Washer \\u2013 In unit", "A\\/C"',
        None,
        None,
        "a    b,\N{NO-BREAK SPACE}\t c \N{EM SPACE},,d\n",
        "[]",
    )
    assert collect_sorted_tuples(
        categorizer.token_rows(amenities_df, ["id"]).drop("category")
    ) == [
        (0, 1, "tv with flix"),
        (0, 2, "news"),
        (1, 1, "washer in unit"),
        (1, 2, "ac"),
        (4, 1, "a  b"),
        (4, 2, "c"),
        (4, 4, "d"),
    ]


def test_first_matching_rule_takes_precedence_over_longest(categorizer, lists):
    expected = {
        "hair dryer": "Bathroom",
        "dish dryer": "Laundry",
        "flix+": "Media",
        "flixx": "Other",
        "un café": "Média",
        "x" * 30_000 + "tv": "Media",
        "spare pillow": "Other",
    }
    assert (
        dict(
            collect_sorted_tuples(
                categorizer.token_rows(lists(*expected), []), "token", "category"
            )
        )
        == expected
    )


def test_tokens_are_grouped_in_sorted_maps(categorizer, lists):
    amenities_df = lists(
        "tv b, , Dryer, tv a, TV b, lamp", "lamp", None, "", "茶 tv,CAFÉ"
    )
    categorized_df = categorizer.with_category_map(amenities_df, "categorized", ["id"])

    assert collect_sorted_tuples(
        categorized_df.select("id", F.to_json("categorized"))
    ) == [
        (0, '{"Laundry":["dryer"],"Media":["tv a","tv b","tv b"]}'),
        (1, None),
        (2, None),
        (3, None),
        (4, '{"Media":["茶 tv"],"Média":["café"]}'),
    ]
