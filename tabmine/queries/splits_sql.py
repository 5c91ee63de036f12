"""SQL implementations of the splitting and sampling queries."""

from tabmine.queries.fragments_sql import shuffle_rank


def _stratum_quotas(stratum: str, sample_size_sql: str) -> str:
    """Build a subquery that allocates a sample across strata using the largest remainder method.

    ``sample_size_sql`` is a SQL expression in terms of the ``total`` row count.
    """
    return f"""(
        SELECT {stratum}, due // total + (row_number() OVER (ORDER BY due % total DESC, {stratum})
                                          <= sum(due % total) OVER () // total)::INT AS quota
        FROM (SELECT {stratum}, sum(count(*)) OVER () AS total, ({sample_size_sql})::HUGEINT * count(*) AS due
              FROM pool GROUP BY {stratum})
    )"""


HOUSE_HOLDOUT = f"""
    SELECT house_id, count(*) AS sale_rows,
           IF({shuffle_rank("house_id")} < count(*) OVER () / 4, 'test', 'train') AS subset
    FROM houses GROUP BY house_id
"""

ISOLATE_HOLDOUT = f"""
    WITH pool AS (SELECT DISTINCT isolate_id, not_mdr FROM isolates WHERE not_mdr IS NOT NULL)
    SELECT isolate_id, not_mdr, IF({shuffle_rank("isolate_id", within="not_mdr")} < quota, 'test', 'train') AS subset
    FROM pool JOIN {_stratum_quotas("not_mdr", "ceil(total / 5)")} USING (not_mdr)
"""

PATIENT_SUBSETS = f"""
    SELECT patient_no, outcome,
           CASE WHEN rank < tests THEN 'test' WHEN rank < tests + (size - tests) / 8 THEN 'validation'
                ELSE 'train' END AS subset
    FROM (SELECT *, {shuffle_rank("patient_no", within="outcome")} AS rank,
                 count(*) OVER (PARTITION BY outcome) AS size, ceil(size / 5) AS tests
          FROM patients WHERE outcome IS NOT NULL)
"""

CHECK_SAMPLE = f"""
    WITH pool AS (SELECT DISTINCT check_id, clinic_id, case_id, checked_at FROM wound_checks)
    SELECT pool.* FROM pool JOIN {_stratum_quotas("clinic_id", "least(total, 20000)")} USING (clinic_id)
    QUALIFY {shuffle_rank("check_id", within="clinic_id")} < quota
"""

SURVEY_FOLDS = f"""
    SELECT survey_id, satisfied,
           (5 * (row_number() OVER (PARTITION BY satisfied ORDER BY survey_id) - 1)
            // count(*) OVER (PARTITION BY satisfied))::INT AS ordered_fold,
           (5 * {shuffle_rank("survey_id", within="satisfied")}
            // count(*) OVER (PARTITION BY satisfied))::INT AS shuffled_fold
    FROM (SELECT DISTINCT survey_id, satisfied FROM flight_surveys WHERE satisfied IS NOT NULL)
"""
