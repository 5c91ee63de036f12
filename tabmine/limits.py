"""Size limits that fail a job with a clear error before it runs out of memory. Each is a Spark session setting."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class Limit(NamedTuple):
    """A limit's Spark config key and default value."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the limit configured in the DataFrame's Spark session."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))

    def advice(self, message: str) -> str:
        """Append a hint on how to raise the limit to an error message."""
        return f"{message}; set {self.setting} to allow more"


LEVELS = Limit("spark.tabmine.maxLevels", 10_000)
CLASSES = Limit("spark.tabmine.maxClasses", 1_000)
RULE_ITEMS = Limit("spark.tabmine.maxRuleItems", 24)
