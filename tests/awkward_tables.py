"""Small source tables that are far dirtier than real ones. All people and errors are synthetic.

Values are drawn from short lists, so ties, duplicates, nulls and near matches occur in every
combination.
"""

import random
from datetime import date, datetime, timedelta

INT_MAX = 2**31 - 1

FIRST_NAMES = [
    "Ada",
    "ada",
    " Ada ",
    "Adá",
    "Aa",
    "Adam",
    "\tAda",
    "",
    "  ",
    None,
    "A" * 60,
    "A🌲a",
]
LAST_NAMES = [
    "Quill",
    "Quill",
    "Quil",
    "Quill ",
    "\xa0Quill",
    "",
    None,
    "Q" * 50,
    "Q" * 51,
]
CATEGORY_ROWS = [
    ("AA_BB", "Shelter", "Tents", "Yes"),
    ("aa_bb ", "Shelter ", " Tarps", None),
    ("CC_DD", "Packs", None, "no "),
    ("CC_DD", "Packs", None, "no "),
    ("EE_FF", None, "   ", ""),
    ("GG_HH", "Winter", "Sleds", "No"),
    (None, "Lost", "n/a", "No"),
]
TIMESTAMPS = [
    None,
    datetime(2020, 2, 29),
    datetime(2022, 6, 1),
    datetime(2022, 6, 1, 9, 30),
    datetime(2022, 6, 1, 9, 30, 0, 250),
    datetime(2022, 6, 2),
    # This hour doesn't exist in time zones that start daylight saving time that night.
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 12, 31, 23, 59, 59),
]
BIRTHDATES = [
    None,
    date(1900, 1, 1),
    date(1900, 1, 1),
    date(1925, 12, 31),
    date(1926, 1, 1),
    date(1992, 2, 29),
    date(2022, 6, 2),
    date(2025, 1, 1),
    date(2025, 1, 2),
]
VALID_DATE_INTS = [
    20220228,
    20220301,
    20220531,
    20220601,
    20220602,
    20230601,
    20240229,
    20250102,
]
INVALID_DATE_INTS = [
    None,
    0,
    -2022060,
    2022061,
    202206011,
    20230229,
    19000229,
    20221301,
    20220600,
]
BOUNDARY_DATE_INTS = [
    10000101,
    15821010,
    18991231,
    19000101,
    20000229,
    20500101,
    20500102,
    99991231,
]
DELIVERY_TIMES = [
    datetime(2025, 1, 1) + timedelta(hours=n) for n in (0, 6, 7, 48, 150, 151, 400)
]
BAD_FIELDS = [
    *("+5", " 5", "5 ", "-", "1.0", "1e3", "007", "-0", "٣", '"7"', "x" * 51, "a\rb"),
    *(str(INT_MAX + 1), str(-INT_MAX - 1), str(2**63), "0" * 30 + "1"),
    *(
        "2023-02-29",
        "2023-2-3",
        "0000-01-01",
        "2023-02-03T04:05:06",
        "2023-02-03 24:00:00",
    ),
]


class _RowGenerator(random.Random):
    def blur(self, key: str) -> str | None:
        """Return the key unchanged, or a padded, lowercase, blank or null variant."""
        variants = [key.lower(), key + "  ", " " + key, "", " ", None]
        return self.choice(variants) if self.random() < 0.25 else key

    def customer_id(self, id_limit: int) -> int | None:
        return self.choice([None, -1, 2**40, 7, 7, 7, *range(id_limit)])

    def customer(self, id_limit: int) -> tuple:
        customer_id = self.customer_id(id_limit)
        return (
            customer_id,
            self.blur(
                f"KN{customer_id if self.random() < 0.8 else self.randrange(id_limit)}"
            ),
            self.choice(FIRST_NAMES),
            self.choice(LAST_NAMES),
            self.choice(["S", "M", " m ", "Married", "", None]),
            self.choice(["F", "M", "f ", "Female", "M\t", None]),
            self.choice(TIMESTAMPS),
        )

    def product(self) -> tuple:
        product_number = self.randrange(14)
        categories = ["AA-BB", "CC-DD", "EE-FF", "GG-HH", "GG-HH", "ZZ-ZZ"]
        category = (
            categories[product_number % len(categories)]
            if self.random() < 0.9
            else self.choice(categories)
        )
        return (
            self.choice([None, *range(40)]),
            self.blur(f"{category}-P-{product_number}" if product_number else category),
            self.choice(["Crag Tent", " Lane Pack", "Wend Mug ", "N" * 70, "", None]),
            self.choice([None, 0, -3, 12, 40]),
            self.choice(["M", "R ", " s", "T", "X", None]),
            self.choice(TIMESTAMPS),
            self.choice(TIMESTAMPS),
        )

    def day(self) -> int | None:
        return self.choice(
            self.choices(
                [VALID_DATE_INTS, INVALID_DATE_INTS, BOUNDARY_DATE_INTS], [8, 1, 1]
            )[0]
        )

    def sale(self) -> tuple:
        quantity = self.choice([1, 1, 1, 2, 3, 0, -2, None, 99999])
        price = self.choice([25, 25, 26, 5, 125, 126, 300, 0, -25, None, -INT_MAX - 1])
        amount = self.choice([None, 0, 70, -7, INT_MAX, -INT_MAX - 1])
        if self.random() < 0.6 and abs((quantity or 0) * (price or 0)) < INT_MAX:
            amount = (quantity or 0) * (price or 0)
        return (
            self.blur(f"ON{self.choice([0, self.randrange(60), self.randrange(60)])}"),
            self.blur(f"P-{self.randrange(16)}"),
            self.customer_id(60),
            *(self.day() for _ in range(3)),
            amount,
            quantity,
            price,
        )

    def demographic(self) -> tuple:
        prefix = self.choice(["NAS", "NAS", "", "", "NASNAS"])
        customer_key = self.blur(
            prefix + self.choice([f"KN{self.randrange(50)}"] * 9 + ["N00000101"])
        )
        gender = self.choice(["F", "male ", " Female", "M", "x", "", None])
        return customer_key, self.choice(BIRTHDATES), gender

    def location(self) -> tuple:
        customer_key = self.blur(
            f"K{self.choice(['-N-', 'N-', 'N', 'N–'])}{self.randrange(50)}"
        )
        countries = [
            "DE",
            " de ",
            "US",
            "usa",
            "US\t",
            "norway",
            " Norway",
            "Côte",
            "",
            "  ",
            None,
        ]
        return customer_key, self.choice(countries)

    def rows(self, count: int, make_row) -> list[tuple]:
        """Generate ``count`` rows plus 20% exact duplicates, in random order."""
        rows = [make_row() for _ in range(count)]
        rows += self.choices(rows, k=count // 5)
        self.shuffle(rows)
        return rows

    def deliveries(self, count: int, make_row) -> list[tuple]:
        return self.rows(count, lambda: (self.choice(DELIVERY_TIMES), *make_row()))

    def line(self, row: tuple, error_rate: float) -> str:
        fields = [
            "" if value is None else str(value).removesuffix(" 00:00:00")
            for value in row
        ]
        if self.random() < error_rate:
            fields[self.randrange(len(fields))] = self.choice(BAD_FIELDS)
        text = ",".join(fields)
        if self.random() < error_rate:
            text = self.choice(
                ["", " ", "\r", text[:9], text + ",", text.replace(",", ";")]
            )
        return text

    def files(self, table: str, rows: list[tuple]) -> list[tuple]:
        """Return the rows as the lines of three CSV files, plus a header-only file.

        One of the headers looks like a data row.
        """
        lines = [(table, "header only.csv", 1, "")]
        headers = {
            "a.csv": "﻿ID,REST",
            "_b+c %41=é.csv": self.line(rows[0], 0),
            "007": " ",
        }
        for file_index, (file_name, header) in enumerate(headers.items()):
            file_lines = [
                header,
                *(self.line(row, file_index * 0.15) for row in rows[file_index::3]),
            ]
            line_ending = self.choice(["", "\r"])
            lines += [
                (table, file_name, line_no, text + line_ending)
                for line_no, text in enumerate(file_lines, 1)
            ]
        return lines


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every source table, keyed by table name."""
    generator = _RowGenerator(seed)
    sources = {
        "crm_cust_info": generator.rows(120, lambda: generator.customer(45)),
        "crm_prd_info": generator.rows(70, generator.product),
        "crm_sales_details": generator.rows(400, generator.sale),
        "erp_cust_az12": generator.rows(70, generator.demographic),
        "erp_loc_a101": generator.rows(60, generator.location),
        "erp_px_cat_g1v2": CATEGORY_ROWS,
    }
    extracts = {**sources, "unknown_table": CATEGORY_ROWS}
    return {
        **sources,
        "crm_cust_delta": generator.deliveries(90, lambda: generator.customer(55)),
        "crm_prd_delta": generator.deliveries(40, generator.product),
        "crm_sales_delta": generator.deliveries(150, generator.sale),
        "extract_lines": [
            line
            for name, rows in extracts.items()
            for line in generator.files(name, rows)
        ],
    }
