"""Data quality audit of the landed JSON pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, expr

from perplake.functions.amounts import totals
from perplake.sources.feeds import FEED_PAGES
from perplake.sources.lists import QUEST_LIST, STAKER_ALLOCATIONS, TRADER_ALLOCATIONS
from perplake.sources.pages import parse_body


def audit_pages(pages: DataFrame) -> DataFrame:
    """Count the pages, elements and distinct records of each entity.

    Each page is parsed once. Page-level metrics are counted on its first element, or on a null row if it has none.
    """
    items_sql = "if(page.complete, page.content[entity], NULL)"
    elements = (
        pages.select("entity", parse_body("map<string, variant>").alias("page"))
        .selectExpr(
            "entity",
            f"try_variant_get({items_sql}, '$', 'array<struct<id string>>') AS items",
        )
        .withColumn("length", array_size("items"))
        .selectExpr("entity", "length", "posexplode_outer(items) AS (place, item)")
    )
    count_conditions = {
        "pages": "coalesce(place, 0) = 0",
        "broken_pages": "length IS NULL",
        "empty_pages": "length = 0",
        "elements": "place IS NOT NULL",
        "keyless_elements": "place IS NOT NULL AND item.id IS NULL",
    }
    counts_by_id = elements.groupBy("entity", "item.id").agg(
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in count_conditions.items()
        ),
        F.max("length").alias("length"),
    )
    return counts_by_id.groupBy("entity").agg(
        *totals(*count_conditions),
        count("id").alias("records"),
        expr("bigint(coalesce(max(length), 0)) AS largest_page"),
    )


def page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each JSON entity's malformed and empty pages, and its total elements versus distinct records."""
    csv_entities = [
        source.name for source in (STAKER_ALLOCATIONS, TRADER_ALLOCATIONS, QUEST_LIST)
    ]
    return audit_pages(
        FEED_PAGES.raw(spark, data_dir).filter(~col("entity").isin(csv_entities))
    )
