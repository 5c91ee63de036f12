"""Small synthetic tables of edge cases for the query tests. All people, animals, notes and files are fictional.

Each table has nulls, NaN or infinities, duplicate rows, and one hot key or point covering about a third of its rows.
"""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tabmine.queries import tables

NOTES = [
    "Infection",
    " NO INFECTION ",
    "no  infection",
    "signs of reinfection",
    "no infection seen",
    "dressing changed",
    None,
]
EXAM_HEADER = ",".join(tables.EXAM_LAYOUT.columns)
EXAM_FILE_CONTENTS = [
    f"{EXAM_HEADER}\n1,2,120,70,20,0,30.5,0.5,31,1\n2,,1e2, 66 ,x,NaN,-.5,1e999,40,2\n\n1,2,3\n{EXAM_HEADER}\n",
    "\ufeff OUTCOME , Patient_No,age,AGE,site\r\n0,1,55,99,north\r\n1,3,,7,\r\n1,3,44,7,south\r\n1,-4,20,1,x",
    "patient_no,Glucose\n5,100\n",
    f"{EXAM_HEADER}\r\n",
    "",
    "\npatient_no,Outcome\n7,1",
    f"patient_no,Outcome\n{'9' * 19},1\n{'9' * 18},0\n007, 1\n",
]


def write_all_tables(output_dir: Path) -> None:
    generator = _SyntheticTableGenerator(np.random.default_rng(7))
    for name in (
        name for name in vars(_SyntheticTableGenerator) if not name.startswith("_")
    ):
        pq.write_table(
            getattr(generator, name)(),
            output_dir / f"{name}.parquet",
            row_group_size=200,
        )


class _SyntheticTableGenerator:
    def __init__(self, rng: np.random.Generator):
        self.random = rng

    def patients(self, n_rows=450):
        outcome = self.random.random(n_rows) < 0.35
        columns = self._measures(outcome) | {"outcome": outcome}
        clean_columns = {
            "cohort": np.where(self.random.random(n_rows) < 0.75, "train", "test"),
            "examined_at": self._times(n_rows),
        }
        return self._table(
            "patient_no", clean_columns, columns, hot=tables.PATIENT_MEASURES
        )

    def screenings(self, n_rows=500):
        columns = self._measures(self.random.random(n_rows) < 0.4)
        columns = {"site": self._skewed(["North", "north", "East", "Lone"], n_rows)} | {
            name: columns[name] for name in tables.SCREENING_MEASURES
        }
        return self._with_copies(
            self._table("screening_id", {"taken_at": self._times(n_rows)}, columns)
        )

    def policies(self, n_rows=300):
        smoker = self.random.random(n_rows) < 0.3
        age = self.random.integers(18, 70, n_rows)
        bmi = self.random.normal(29, 4, n_rows).round(2).astype(str).astype(object)
        bmi[:9] = [
            " 31.5 ",
            "",
            "n/a",
            "27,5",
            "3.1E+01",
            "-28",
            "2950",
            "NaN",
            "1e999",
        ]
        columns = {
            "age": age,
            "gender": self.random.integers(0, 2, n_rows),
            "bmi": bmi,
            "children": np.full(n_rows, 2),
        }
        columns |= {
            "smoker": smoker,
            "charges": 100.0 * age
            + 20_000 * smoker
            + self.random.exponential(1_000, n_rows),
        }
        return self._with_copies(self._table("policy_id", {}, columns))

    def foods(self, n_rows=240):
        centroids = self.random.uniform(5, 60, (4, 7))[
            self.random.integers(0, 4, n_rows)
        ]
        noise_scale = np.where(np.arange(n_rows) % 15, 1, 4)[:, None]
        values = (
            centroids + self.random.normal(0, 1.5, (n_rows, 7)) * noise_scale
        ).round(1)
        values[5:7, 0] *= 20
        manufacturers = self._skewed(
            ["Acme", "acme", "Acme ", "Müller & 'Söhne'", "a.b`c"], n_rows
        )
        columns = {
            "food_name": np.arange(n_rows).astype(str),
            "manufacturer": manufacturers,
        } | dict(zip(tables.NUTRIENTS, values.T))
        return self._table("food_id", {}, columns, hot=tables.NUTRIENTS)

    def shoppers(self, n_rows=300):
        cluster_ids = self.random.integers(0, 4, n_rows)
        centroids = np.array([(25, 30, 80), (35, 95, 85), (55, 90, 15), (62, 40, 40)])
        values = centroids[cluster_ids] + self.random.integers(-6, 7, (n_rows, 3))
        campaigns = np.array(["spring", "gala", "none", "coupon"], object)
        campaign = campaigns[np.where(self.random.random(n_rows) < 0.8, cluster_ids, 0)]
        campaign[-1] = "single"
        return self._table(
            "shopper_id",
            {},
            {"campaign": campaign} | dict(zip(tables.SHOPPER_FEATURES, values.T)),
            hot=tables.SHOPPER_FEATURES,
        )

    def houses(self, n_rows=300):
        sqft_living = self.random.integers(400, 4_000, n_rows)
        bedrooms = self.random.integers(1, 6, n_rows)
        price = sqft_living**0.9 * self.random.lognormal(6, 0.2, n_rows)
        price[:2] = (0, -1)
        sqft_living[2] = 0
        columns = {
            "area_id": self._skewed(np.arange(60), n_rows),
            "price": price,
            "sqft_living": sqft_living,
        }
        columns |= {
            "sqft_lot": self.random.integers(500, 90_000, n_rows),
            "bedrooms": bedrooms,
            "bathrooms": bedrooms / 2,
        }
        columns |= {
            "floors": np.ones(n_rows),
            "grade": self.random.integers(3, 13, n_rows),
            "yr_built": self.random.integers(1900, 2020, n_rows),
        }
        table = self._table("house_id", {}, columns)
        return self._with_copies(
            table.set_column(0, "house_id", pa.array(np.arange(n_rows) % 280))
        )

    def districts(self, n_rows=200):
        status = self.random.choice([1, 2, 3], n_rows, p=[0.2, 0.5, 0.3])
        values = self.random.lognormal(
            status[:, None] * self.random.normal(0, 0.4, 12), 0.5
        ) * 10.0 ** self.random.integers(-1, 10, 12)
        values[3, 3] *= -1
        columns = (
            {"district_name": np.full(n_rows, "Vale")}
            | dict(zip(tables.INDICATORS, values.T))
            | {"development_status": status}
        )
        return self._table("district_id", {}, columns, hot=tables.INDICATORS)

    def flight_surveys(self, n_rows=600):
        satisfied = self.random.random(n_rows) < 0.4
        submitted_at = self._times(n_rows)
        columns = {
            name: self._skewed(["Plain", "plain", " Padded", "It's"], n_rows)
            for name in tables.FLIGHT_CATEGORIES
        }
        columns["travel_class"][submitted_at > np.datetime64("2025-10-01")] = "New"
        columns |= {
            "age": self.random.integers(10, 80, n_rows),
            "flight_distance": self.random.integers(100, 3_000, n_rows),
        }
        columns |= {
            name: self.random.integers(1, 4, n_rows) + 2 * satisfied
            for name in tables.FLIGHT_RATINGS
        }
        columns |= {
            name: self.random.exponential(12, n_rows).astype(int)
            for name in ("departure_delay", "arrival_delay")
        }
        remarks = [
            "",
            "null",
            ' a, "b" \\',
            "two\nlines",
            "two\r\nlines",
            "lone\rreturn",
            "#1 座位 🙂",
            '""',
            "x" * 9_000,
            "\\N",
            " ",
        ]
        columns |= {
            "remark": self.random.choice(remarks, n_rows),
            "satisfied": satisfied,
        }
        return self._with_copies(
            self._table("survey_id", {"submitted_at": submitted_at}, columns)
        )

    def isolates(self, n_rows=700):
        resistant = self.random.random((n_rows, 7)) < [
            0.5,
            0.3,
            0.25,
            0.2,
            0.15,
            0.1,
            0.1,
        ]
        drug_resistance = np.repeat(resistant, 2, axis=1) ^ (
            self.random.random((n_rows, 14)) < 0.01
        )
        columns = {
            "age": self.random.integers(0, 31, n_rows),
            "gram_id": self._skewed(["Negative", "Positive", " negative"], n_rows),
        }
        columns |= {"decade": self._skewed(["2010-2020", "2000-2010"], n_rows)} | dict(
            zip(tables.DRUGS, drug_resistance.T)
        )
        columns["not_mdr"] = drug_resistance.sum(axis=1) < 4
        clean_columns = {
            "clinic_id": self._skewed(np.arange(1, 40), n_rows),
            "reported_at": self._times(n_rows),
        }
        return self._with_copies(
            self._table("isolate_id", clean_columns, columns), share=0.03
        )

    def wound_checks(self, n_rows=900):
        case_ids = self._skewed(np.arange(120), n_rows)
        checked_at = (
            self._times(n_rows).astype("datetime64[D]").astype("datetime64[us]")
        )
        received_at = (
            checked_at
            + self.random.exponential(4e9, n_rows).astype("timedelta64[us]")
            - np.timedelta64(5, "m")
        )
        clean_columns = {
            "clinic_id": case_ids % 9 + 1,
            "case_id": case_ids,
            "checked_at": checked_at,
            "received_at": received_at,
        }
        return self._with_copies(
            self._table(
                "check_id", clean_columns, {"note": self.random.choice(NOTES, n_rows)}
            )
        )

    def clinic_models(self):
        rows = [
            (1, "transition", "a", "b", 1.0),
            (1, "transition", "b", "a", 1.0),
            (2, "initial", "only", None, 3.0),
        ]
        rows += [
            (3, "transition", "start", target, 0.5)
            for target in ("Trap", "trap", "trap", "loop")
        ]
        rows += [
            (3, "transition", "loop", "back", 2.0),
            (3, "transition", "back", "loop", 0.1),
            (3, "emission", "back", "Fever", 1.0),
        ]
        rows += [
            (4, "transition", "a", "b", weight)
            for weight in (0.0, -1.0, None, float("nan"), float("inf"))
        ]
        for clinic_id in range(5, 9):
            states = [f"s{i}" for i in range(2 * clinic_id - 8)]
            rows += [
                (clinic_id, "initial", state, None, self.random.random())
                for state in states
                if clinic_id % 2
            ]
            for kind, targets in (
                ("transition", [*states, None]),
                ("emission", ["Infection", "No Infection"]),
            ):
                rows += [
                    (clinic_id, kind, state, target, round(self.random.random(), 1))
                    for state in states
                    for target in targets
                ]
        return pa.table(
            list(zip(*rows)),
            names=["clinic_id", "entry_kind", "state_name", "leads_to", "weight"],
        )

    def exam_files(self):
        bodies = EXAM_FILE_CONTENTS * 2
        delivered_at = (
            self._times(len(bodies)).astype("datetime64[Y]").astype("datetime64[us]")
        )
        return self._table(
            "file_id",
            {
                "file_name": np.full(len(bodies), "exams.csv"),
                "delivered_at": delivered_at,
                "body": np.array(bodies),
            },
            {},
        )

    def embeddings(self, n_rows=40):
        vectors = self.random.normal(3, 1, (n_rows, 64)).tolist()
        vectors[0], vectors[1], vectors[2][5], vectors[3][6], vectors[4] = (
            None,
            vectors[1][:10],
            None,
            float("nan"),
            vectors[5],
        )
        return pa.table(
            {
                "vec_id": np.arange(n_rows),
                "embedding": pa.array(vectors, pa.list_(pa.float32())),
            }
        )

    def part(self, n_rows=40):
        return self._table(
            "p_partkey",
            {},
            {"p_brand": self.random.choice([f"Brand#{i}" for i in range(6)], n_rows)},
        )

    def lineitem(self, n_rows=1_500):
        part_keys = pa.array(
            self.random.integers(1, 140, n_rows), mask=self.random.random(n_rows) < 0.02
        )
        return pa.table(
            {"l_orderkey": self._skewed(np.arange(200), n_rows), "l_partkey": part_keys}
        )

    def _measures(self, outcome: np.ndarray) -> dict:
        def sample_normal(mean, shift, stddev):
            return self.random.normal(mean + shift * outcome, stddev)

        values = [
            sample_normal(3, 1, 1.5),
            sample_normal(100, 40, 15),
            sample_normal(70, 5, 9),
            sample_normal(25, 4, 7),
            sample_normal(80, 40, 30),
        ]
        values = [
            *(value.astype(int) for value in values),
            sample_normal(29, 6, 4).round(1),
            sample_normal(0.4, 0.1, 0.1).round(3),
            sample_normal(32, 10, 6).astype(int),
        ]
        return dict(zip(tables.PATIENT_MEASURES, values))

    def _times(self, n_rows: int) -> np.ndarray:
        microseconds = self.random.integers(0, 730 * 86_400 * 10**6, n_rows)
        return np.datetime64("2024-01-01", "us") + microseconds.astype(
            "timedelta64[us]"
        )

    def _skewed(self, values, n_rows: int) -> np.ndarray:
        return np.where(
            self.random.random(n_rows) < 1 / 3,
            values[0],
            self.random.choice(values, n_rows),
        )

    def _table(
        self, key_column: str, clean_columns: dict, dirty_columns: dict, hot=()
    ) -> pa.Table:
        """Build a table with ascending, non-contiguous keys, injecting nulls, NaN and infinities into ``dirty_columns`` only."""
        n_rows = len(next(iter((clean_columns | dirty_columns).values())))
        columns = {key_column: 3 * np.arange(n_rows) + 1}
        columns |= {
            name: (
                pd.to_datetime(values, utc=True) if values.dtype.kind == "M" else values
            )
            for name, values in clean_columns.items()
        }
        for name, values in dirty_columns.items():
            if name in hot:
                values[10::3] = values[10]
            if values.dtype.kind == "f":
                values[self.random.integers(10, n_rows - 1, 3)] = (
                    np.nan,
                    np.inf,
                    -np.inf,
                )
            if values.dtype.kind in "bi" and not name.endswith("_id"):
                values = values.astype(np.int32)
            columns[name] = pa.array(
                values,
                mask=(self.random.random(n_rows) < 0.015)
                & (np.arange(n_rows) < n_rows - 1),
            )
        return pa.table(columns)

    def _with_copies(self, table: pa.Table, share: float = 0.3) -> pa.Table:
        """Add duplicates of a few random rows and many duplicates of the last row, then randomize the row order."""
        duplicate_indices = [
            *self.random.integers(0, len(table), 12),
            *[len(table) - 1] * int(share * len(table)),
        ]
        return table.take(
            self.random.permutation([*range(len(table)), *duplicate_indices])
        )
