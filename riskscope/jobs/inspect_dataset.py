"""Profile the snapshot dataset before modelling."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope import cli
from riskscope.operators import profile
from riskscope.operators.contracts import enforce_data_contract
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.tables import read_snapshots, read_table


def inspect_dataset(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check the data contract, then report size, dates, class balance, departments and policies."""
    snapshots_df = enforce_data_contract(read_snapshots(spark, data_dir, settings))
    summary_df = profile.dataset_profile(snapshots_df).selectExpr(
        "'summary' AS section",
        """stack(5, 'rows', double(row_count), date(NULL),
                    'columns', double(column_count), NULL,
                    'target_rate', target_rate, NULL,
                    'first_date', NULL, first_date,
                    'last_date', NULL, last_date) AS (item, amount, date_value)""",
    )
    counts_by_section = {
        "target": profile.target_distribution(snapshots_df),
        "department": snapshots_df.where("department IS NOT NULL")
        .groupBy("department")
        .count(),
        "policy": read_table(spark, data_dir, "feature_policy")
        .groupBy("policy")
        .count(),
    }
    section_dfs = [
        counts_df.toDF("item", "amount").select(
            F.lit(section).alias("section"),
            F.col("item").cast("string"),
            F.col("amount").cast("double"),
            F.lit(None).cast("date").alias("date_value"),
        )
        for section, counts_df in counts_by_section.items()
    ]
    return reduce(DataFrame.unionByName, section_dfs, summary_df)


if __name__ == "__main__":
    cli.run(inspect_dataset)
