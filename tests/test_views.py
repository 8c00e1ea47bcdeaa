"""The marts can be queried by name in SQL."""

from tests.compare import spark_rows
from tidemark.plans import marts
from tidemark.plans.views import register_views


def test_views_answer_sql(spark, sf0001):
    names = register_views(spark, sf0001)
    assert "mart_event_study" in names
    by_sql = spark.sql("SELECT ticker, count(*) AS n FROM mart_daily_signals GROUP BY ticker")
    by_api = marts.mart_daily_signals(spark, sf0001).groupBy("ticker").count()
    assert sorted(spark_rows(by_sql)) == sorted(spark_rows(by_api))
    severe = spark.sql("SELECT count(*) FROM mart_event_study WHERE max_severity >= 4").first()[0]
    assert severe == marts.mart_event_study(spark, sf0001).where("max_severity >= 4").count()
