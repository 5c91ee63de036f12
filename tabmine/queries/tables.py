"""Table loading helpers and column groups shared by the queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabmine.functions import sql
from tabmine.models.scaling import standardize
from tabmine.operators.columns import drop_incomplete_rows
from tabmine.sources.deliveries import Layout
from tabmine.sources.runs import JobResult

PATIENT_MEASURES = [
    "pregnancies",
    "glucose",
    "blood_pressure",
    "skin_thickness",
    "insulin",
    "bmi",
    "pedigree",
    "age",
]
SCREENING_MEASURES = [name for name in PATIENT_MEASURES if name != "insulin"]
# Blood pressure is missing for most patients in the test cohort.
COHORT_MEASURES = [name for name in PATIENT_MEASURES if name != "blood_pressure"]
NUTRIENTS = ["calories", "protein", "fat", "carbs", "sugars", "fiber", "sodium"]
SHOPPER_FEATURES = ["age", "income", "spending"]
HOUSE_VALUES = [
    "price",
    "sqft_living",
    "sqft_lot",
    "bedrooms",
    "bathrooms",
    "floors",
    "grade",
    "yr_built",
]
INDICATORS = [
    "birth_rate",
    "co2_emissions",
    "fertility_rate",
    "gasoline_price",
    "gdp",
    "infant_mortality",
    "life_expectancy",
    "maternal_mortality",
    "minimum_wage",
    "physicians",
    "population",
    "unemployment_rate",
]
DRUGS = [
    "ampicillin",
    "penicillin",
    "oxacillin",
    "ticarcillin",
    "cefazolin",
    "ceftiofur",
    "erythromycin",
    "rifampin",
    "gentamicin",
    "tetracycline",
    "trimethoprim_sulfa",
    "amikacin",
    "enrofloxacin",
    "chloramphenicol",
]
RESISTANCE_STATES = ["ampicillin", "penicillin", "not_mdr"]
FLIGHT_CATEGORIES = ["gender", "customer_type", "travel_type", "travel_class"]
FLIGHT_RATINGS = [
    "seat_comfort",
    "wifi",
    "catering",
    "boarding",
    "crew_service",
    "cleanliness",
]
FLIGHT_NUMBERS = [
    "age",
    "flight_distance",
    *FLIGHT_RATINGS,
    "departure_delay",
    "arrival_delay",
]

# Cutoff for time-based splits: models train on the rows before this timestamp.
TRAINING_END = "TIMESTAMP_LTZ '2025-01-01 00:00:00Z'"

# Maps the headers of an examination file to columns in the patients table.
EXAM_LAYOUT = Layout(
    columns={
        "patient_no": "patient_no",
        "Pregnancies": "pregnancies",
        "Glucose": "glucose",
        "BloodPressure": "blood_pressure",
        "SkinThickness": "skin_thickness",
        "Insulin": "insulin",
        "BMI": "bmi",
        "DiabetesPedigreeFunction": "pedigree",
        "Age": "age",
        "Outcome": "outcome",
    },
    key="patient_no",
    label="Outcome",
)


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the named table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from Parquet."""
    return spark.read.parquet(table_path(data_dir, name))


def standardize_complete_rows(
    df: DataFrame, features: Sequence[str], *passthrough_cols: str, ddof: int = 0
) -> DataFrame:
    """Drop rows with missing features, then return ``passthrough_cols`` and the z-scored features."""
    return standardize(
        drop_incomplete_rows(df.select(*passthrough_cols, *features), features),
        features,
        ddof,
    )


def with_metric(result: JobResult, name: str) -> DataFrame:
    """Add the named metric from a job's report to its result table as a constant column."""
    return result.table.withColumn(name, expr(sql.number(result.report[name])))
