"""Edge-case test tables: the smallest source tables plus edge-case rows. All data is synthetic.

Values are drawn from small pools to produce many ties, chains, duplicates and null keys. About a third
of the added rows share one hot key. The CSV lines are deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from episift.sources.csv_layouts import LAYOUTS
from episift.sources.schemas import MATERNITY_RECORD, TABLES, numbered_fields
from tests.support import make_baby, make_episode

PLAIN_CODES = ["A1", "A10", "B2", "C3", "LOOP1", "LOOP3", "SELF", "DEEP20", "ORPHAN"]
EDGE_CASE_STRINGS = [
    "",
    " ",
    "a1",
    " A1",
    "A1\t",
    "A,1",
    'A"1',
    '"',
    '""',
    "A_",
    "A%",
    "A\\",
    "#1",
    "NULL",
    "ä1",
    "～",
    "𝔸",
    "'",
]
PROVIDERS = [
    "PV0001",
    "PV0002",
    "PV0003",
    " PV0001",
    "pv0001",
    "",
    " ",
    None,
    "～",
    "𝔸",
]
PATIENT_IDS = [
    "AA",
    "AB",
    "BB",
    "BA",
    "CB",
    "A",
    "B",
    "AAA",
    "ABA",
    "ABB",
    "aa",
    " AA",
    "A𝔸",
    "",
    " ",
    "UNLINKED",
    None,
]
YEARS = [
    2019,
    2020,
    2020,
    2021,
    2021,
    2023,
    1900,
    0,
    -1,
    2**31 - 1,
    2**31 - 2,
    -(2**31),
    None,
]
DATES = [date(2020, 12, 26) + timedelta(days) for days in range(12)]
EDGE_CASE_DATES = [
    date(1900, 1, 1),
    date(1582, 10, 10),
    date(2020, 2, 29),
    date(9999, 11, 1),
    None,
    None,
]
NUMBERS = [
    *"0123456789",
    "10",
    "24",
    "25",
    "26",
    "42",
    "43",
    "49",
    "50",
    "87",
    "88",
    "98",
    "99",
    "110",
    "-1",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    " 1",
    "01",
    "+2 ",
    "1\t",
    "1\n",
    "2.0",
    "1e1",
    "١",
    "2147483647",
    "2147483648",
    "- 1",
]
LETTERS = ["M", "F", "U", " F", "f", "X", "X ", "x", "Z", "S", "B", "I", "NK"]
BIRTH_WEIGHTS = [
    "200",
    "201",
    "325",
    "326",
    "944",
    "945",
    "2935",
    "3400",
    "4999",
    "5000",
    "7000",
    "7001",
    "9999",
    "10000",
]
CUTOFF = datetime(2023, 1, 1, tzinfo=timezone.utc)


class _EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability):
        return self.random.random() < probability

    def ids(self, count):
        return self.random.sample([-(2**63), 2**63 - 1, *range(-50, count - 52)], count)

    def day(self):
        return self.pick(EDGE_CASE_DATES if self.chance(0.1) else DATES)

    def instant(self):
        return CUTOFF + timedelta(microseconds=self.pick([-(10**13), -1, 0, 1, 10**13]))

    def codes(self, diagnoses=3, operations=2, filled=0.7):
        fields = numbered_fields("diag", diagnoses) + numbered_fields(
            "oper", operations
        )
        edge_cases = [*EDGE_CASE_STRINGS, "two\nlines", "two\r\nlines", "end\r"]
        return {
            field: self.pick(edge_cases if self.chance(0.3) else PLAIN_CODES)
            for field in fields
            if self.chance(filled)
        }

    def coded(self, **code_options):
        provider = "PV0001" if self.chance(1 / 3) else self.pick(PROVIDERS)
        return dict(
            patient_id=self.pick(PATIENT_IDS), healthcare_provider=provider
        ) | self.codes(**code_options)

    def patient_records(self):
        rows = [self.coded() | dict(year=self.pick(YEARS)) for _ in range(900)]
        chain = [dict(diag_01=f"N{i}", oper_01=f"N{i + 1}") for i in range(30)]
        return rows + rows[:40] + chain * 3 + [{}]

    def admission_records(self):
        rows = []
        for admission_id in self.ids(600):
            near_cutoff = datetime(2021, 2, 1, tzinfo=timezone.utc) + timedelta(
                microseconds=self.pick([-1, 0, 1])
            )
            received_at = self.pick(
                [
                    near_cutoff,
                    self.instant(),
                    datetime(1899, 12, 31, 23, tzinfo=timezone.utc),
                ]
            )
            rows.append(
                self.coded()
                | dict(
                    admission_id=admission_id,
                    admission_date=self.day(),
                    received_at=received_at,
                )
            )
        return rows + rows[:30] + rows[:1] * 300

    def coded_episodes(self):
        return [
            self.coded(
                diagnoses=20, operations=24, filled=self.pick([0, 0.05, 0.1, 0.1, 1])
            )
            | dict(episode_id=episode_id, year=self.pick(YEARS))
            for episode_id in self.ids(150)
        ]

    def health_records(self):
        rows = []
        for i, record_id in enumerate(self.ids(1200)):
            if i < 60:
                start = date(2010, 1, 1) + timedelta(2 * i)
                key = dict(
                    patient_id="CHAIN", dob=DATES[0], epistart=start, epiend=DATES[0]
                )
            elif self.chance(1 / 3):
                key = dict(
                    patient_id="AA", dob=DATES[0], epistart=DATES[1], epiend=DATES[2]
                )
            else:
                birth_date = self.pick([*DATES[:4], None])
                key = dict(
                    patient_id=self.pick(PATIENT_IDS),
                    dob=birth_date,
                    epistart=self.day(),
                    epiend=self.day(),
                )
            demographics = dict(
                sex=self.pick(["1", "2", "9", "F", "", None]),
                ethnicity=self.pick(["A", "A", "", None]),
            )
            rows.append(
                key
                | demographics
                | self.codes(3, 0)
                | dict(record_id=record_id, received_at=self.instant())
            )
        return rows

    def reviewed_pairs(self):
        return [
            dict(pair_id=pair_id, same_episode=self.pick([0, 1, 2, None]))
            | dict(
                left_record_id=self.pick([7, 7, 8, 99_999]),
                right_record_id=self.random.randrange(100),
            )
            for pair_id in self.ids(60)
        ]

    def delivery(self, source_row):
        admission_date = DATES[0] + timedelta(
            self.pick([0, 0, 0, 6, 160, 161, 181, 182, 342, 343, 700])
        )
        row = make_episode(
            source_row,
            self.pick([*PATIENT_IDS, *(f"M{i}" for i in range(200))]),
            admission_date,
        )
        row |= (
            make_baby(
                2,
                admission_date,
                birweit=self.pick(BIRTH_WEIGHTS),
                gestat=self.pick(NUMBERS[10:]),
            )
            if self.chance(0.4)
            else {}
        )
        row |= dict(birweit1=self.pick(BIRTH_WEIGHTS)) if self.chance(0.1) else {}
        for field in MATERNITY_RECORD:
            if self.chance(0.06):
                values_by_type = {
                    "int": YEARS,
                    "date": DATES + EDGE_CASE_DATES,
                    "string": NUMBERS + EDGE_CASE_NUMBERS + LETTERS,
                }
                row[field.name] = self.pick(
                    values_by_type[field.dataType.simpleString()]
                )
        if self.chance(1 / 3):
            return row | dict(
                extract_hes_id="HOT",
                procode="PV0001",
                epistart=DATES[0],
                epiend=DATES[1],
            )
        return row | dict(
            procode=self.pick(PROVIDERS), ethnos=self.pick(["1", "2", " 9", *LETTERS])
        )

    def maternity_episodes(self):
        return [self.delivery(source_row) for source_row in self.ids(1200)]

    def maternity_corrections(self):
        rows = [
            self.delivery(
                5 if self.chance(1 / 3) else self.random.randrange(1100, 1200)
            )
            | dict(correction_id=correction_id, corrected_at=self.instant())
            | dict(
                change_kind=self.pick(["replace", "replace", "withdraw", "Withdraw"])
            )
            for correction_id in self.ids(200)
        ]
        return rows + rows[:20]

    def csv_field(self, data_type):
        if data_type == "string":
            value = self.pick(
                [
                    *PLAIN_CODES,
                    *EDGE_CASE_STRINGS,
                    "a\rb",
                    "\x00",
                    "\ufeff",
                    "\uffff",
                    None,
                    None,
                ]
            )
        elif data_type == "int":
            value = (
                self.pick([*EDGE_CASE_NUMBERS[:7], *EDGE_CASE_NUMBERS[8:]])
                if self.chance(0.3)
                else "2020"
            )
        else:
            edge_cases = [
                "",
                None,
                "29/02/2019",
                "29/02/2020",
                "1/2/2020",
                " 01/02/2020",
                "01/13/2020",
                "10/10/1582",
            ]
            value = (
                self.pick([*edge_cases, "01/01/0000", "01/02/20200"])
                if self.chance(0.15)
                else "06/11/2019"
            )
        if value is not None and (
            not value or "," in value or '"' in value or self.chance(0.2)
        ):
            return '"' + value.replace('"', '""') + '"'
        return value or ""

    def extract_lines(self):
        rows = []
        for line_id in self.ids(900):
            layout = self.pick(LAYOUTS)
            text = ",".join(
                self.csv_field(field.dataType.simpleString()) for field in layout.schema
            )
            if self.chance(0.25):
                offset = self.random.randrange(len(text))
                malformed_lines = [
                    text[:offset],
                    text[:offset] + '"' + text[offset:],
                    text + ",",
                    text + "\r",
                    " " + text,
                    "",
                ]
                text = self.pick([*malformed_lines, ",".join(layout.schema.names)])
            metadata = dict(
                file_name=self.pick(["a.csv", "a.csv", "b, c+%.csv", "../ä.csv", ""])
            )
            metadata |= dict(
                layout=layout.name if self.chance(0.97) else "other",
                line_no=self.random.randrange(20),
            )
            rows.append(metadata | dict(line_id=line_id, line_text=text))
        return rows

    def code_catalog(self):
        parents = dict(
            A1="B2",
            A10="A1",
            B2=None,
            C3="LOOP1",
            SELF="SELF",
            ORPHAN="GONE",
            DEEP0="B2",
        )
        parents |= dict(LOOP1="LOOP2", LOOP2="LOOP3", LOOP3="LOOP1") | {
            " ": None,
            "Ä1": None,
        }
        parents |= {f"DEEP{depth}": f"DEEP{depth - 1}" for depth in range(1, 21)}
        return [
            dict(
                code=code,
                parent_code=parent,
                kind=self.pick(["diag", "diag", "oper", "other"]),
            )
            | dict(
                only_sex=self.pick(["1", "2", "", None]),
                min_repeat_days=self.pick([0, 1, 3, 3, 400, None]),
            )
            | dict(last_valid_year=self.pick([2020, None]))
            for code, parent in parents.items()
        ]

    def providers(self):
        areas = {"": "", "～": None}
        return [
            dict(healthcare_provider=code, provider_name="Made up", area=area)
            for code, area in areas.items()
        ]

    def birth_weight_limits(self):
        return [
            dict(sexbaby=9, gestat=37, min_grams=1, max_grams=2),
            dict(sexbaby=1, gestat=49, min_grams=9, max_grams=2),
        ]

    def check_rules(self):
        return [
            dict(rule_id=-1, field_name="ethnos", score=5),
            dict(
                rule_id=1,
                field_name="ethnos",
                match_text="X",
                min_value=1,
                max_value=1,
                score=4,
            ),
            dict(rule_id=2, field_name="delmeth2", match_text="", score=8),
            dict(rule_id=3, field_name="epitype", min_value=5, max_value=2, score=7),
            dict(rule_id=4, field_name="dob", score=8),
            dict(rule_id=5, field_name="SEX", score=8),
        ]


def write_edge_case_tables(source_dir, output_dir, seed=0):
    """Write each source table with edge-case rows added, shuffled and split into multiple row groups."""
    generator = _EdgeCaseGenerator(seed)
    for name in TABLES:
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        table = pa.concat_tables(
            [
                source_table,
                pa.Table.from_pylist(getattr(generator, name)(), source_table.schema),
            ]
        )
        shuffled = table.take(
            generator.random.sample(range(table.num_rows), table.num_rows)
        )
        pq.write_table(shuffled, output_dir / f"{name}.parquet", row_group_size=1000)


def write_empty_tables(source_dir, output_dir):
    """Write an empty copy of each source table, preserving its schema."""
    for name in TABLES:
        pq.write_table(
            pq.read_table(source_dir / f"{name}.parquet").slice(0, 0),
            output_dir / f"{name}.parquet",
        )
