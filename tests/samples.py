"""Small test datasets. All data is synthetic, including the malformed CSV records."""

import random
from datetime import UTC, datetime, timedelta

START_TIME = datetime(2026, 3, 3, tzinfo=UTC)

# A clean dataset, small enough to compute expected results by hand.
CLEAN_TABLES = {
    "raw_orders": [
        (10, 1, "prior", 1, 0, "08", None),
        (11, 1, "prior", 2, 1, "12", 7.0),
        (12, 1, "prior", 3, 6, "17", 0.0),
        (13, 1, "prior", 4, 1, "21", 1.0),
        (14, 1, "train", 5, 0, "04", 1.0),
        (20, 2, "prior", 1, 6, "05", None),
        (21, 2, "test", 2, 1, "16", 30.0),
        (30, 3, "prior", 1, 0, "20", None),
    ],
    "raw_order_products_prior": [
        (10, 100, 1, 0),
        (10, 101, 2, 0),
        (11, 102, 1, 0),
        (11, 100, 2, 1),
        (12, 101, 1, 1),
        (13, 102, 1, 1),
        (20, 100, 1, 0),
        (30, 102, 1, 0),
    ],
    "raw_order_products_train": [(14, 100, 1, 1), (14, 103, 2, 0)],
    "raw_products": [
        (100, "Banana", 1, 1),
        (101, '12" Pizza, Large', 2, 2),
        (102, "Crème Fraîche", 3, 3),
        (103, "Kale", 1, 1),
        (104, "Unsold Soap", 4, 4),
    ],
    "raw_aisles": [
        (1, "fresh produce"),
        (2, "frozen pizza"),
        (3, "cream"),
        (4, "soap"),
    ],
    "raw_departments": [(1, "produce"), (2, "frozen"), (3, "dairy"), (4, "household")],
}

EDGE_CASE_STRINGS = [
    *(
        "NA",
        "null",
        "\\N",
        "#1",
        " padded ",
        "\ttab",
        "   ",
        "no\N{NO-BREAK SPACE}break",
    ),
    *('"', '""', '"quoted"', '9" pie, "deluxe"', ",", "back\\slash\\", '\\"', "it's"),
    *("two\nlines", "blank\n\nline", "ends\n", "\nstarts", "dos\r\nline", "mac\rline"),
    *(
        "cr\N{LATIN SMALL LETTER E WITH GRAVE}me",
        "cre\N{COMBINING GRAVE ACCENT}me",
        "特選 🍐",
        "long " * 2000,
    ),
]

ORDER_HEADER = "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order"
LINE_HEADER = "order_id,product_id,add_to_cart_order,reordered"

ARCHIVE = {
    ("export_1", "orders.csv", ORDER_HEADER): [
        "1,1,prior,1,0,08,",
        '"2","1","","2","7"," 9","2.5"',
        "",
        "+3,1, x ,3,0,,.5",
    ],
    ("export_1", "products.csv", "Product_ID,Department_ID,Aisle_ID,Product_Name"): [
        '1,2,3,"two\n\nlines, ""quoted"" \\"',
        "2,2,3,NA",
        '3,2,3,""',
        "-9223372036854775808,2,3, spaced ",
    ],
    ("export_1", "departments.csv", "department,department_id"): [],
    ("export_1", "order_products__prior.csv", LINE_HEADER): [
        "1,1,1,0",
        "1,1,1,0",
        '"2","1","1","1"',
    ],
    ("export_1", "my notes [old].txt", "Note,Size.cm,Nothing"): [
        "a,1,",
        "b,1.5,",
        "too,few",
    ],
    ("export_2", "orders.csv", ORDER_HEADER.upper()): [
        "9223372036854775807,2,train,1,0,00,"
    ],
    ("export_2", "aisles.csv", "aisle_id,aisle"): ["1,fine", "2,one,too many"],
    (
        "export_2",
        "order_products__train.csv",
        "product_id,order_id,reordered,add_to_cart_order",
    ): [
        *(
            "7,8,0,1",
            "7,8",
            "7,8,0,1,",
            ",x,0,1",
            "x,,0,1",
            "7, 8,0,1",
            "7,8,0,1.0",
            "#7,8,0,1",
            '7,8,0,""',
        ),
        *(
            "7,9223372036854775808,0,1",
            "product_id,order_id,reordered,add_to_cart_order",
            '7,8,0,"1\n"',
            ",,,",
        ),
    ],
    ("export_3", "orders.csv", ORDER_HEADER): [
        "5,1,prior,1,0,08,30+",
        "6,1,prior,1,0,08,NaN",
        "7,1,prior,1,0,08,1d",
    ],
    ("export_3", "products.csv", "product_id,product_name,aisle_id,department_id"): [
        "1,fine,1,1",
        " ",
    ],
    ("export_4", "aisles.csv", "aisle_id,aisle"): ["4,only file"],
}


def make_tables_with_rows(**extra_rows: list[tuple]) -> dict[str, list[tuple]]:
    """Return the clean tables with extra rows appended."""
    return {
        name: [*CLEAN_TABLES.get(name, []), *extra_rows.get(name, [])]
        for name in {*CLEAN_TABLES, *extra_rows}
    }


def generate_dirty_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables with duplicates, orphan records, nulls, ties, edge-case IDs, and rows up to a week late."""
    rng = random.Random(seed)
    product_ids = [-5, 0, *range(1, 25), 2**40]
    order_ids = rng.sample([*range(-20, 900), *range(2**33, 2**33 + 50)], 700)

    def make_order(
        order_id: int, user_id: int, order_number: int, eval_set: str
    ) -> tuple:
        hour = rng.choice(
            [f"{rng.randrange(24):02d}"] * 6 + [None, " 9", "7 ", "24", "-1"]
        )
        eval_set = rng.choice([eval_set] * 12 + [None, "Prior", "train ", "test"])
        days_since_prior = rng.choice([None, -1.0, 0.0, 0.1, 0.7, 2.5, 3.0, 7.0, 30.0])
        return (
            order_id,
            user_id,
            eval_set,
            order_number,
            rng.choice([-1, 0, 0, 1, 2, 3, 6, 6, 7]),
            hour,
            days_since_prior,
        )

    def make_order_lines(order_id: int) -> list[tuple]:
        items = rng.choices(product_ids, [8, *[1] * 26], k=rng.choice([0, 1, 2, 3, 6]))
        items += rng.choice([[], [], [1, 2, 3, 4], [7, 8], [999]]) if items else []
        positions = (
            rng.choice([pos] * 20 + [0, 1, 999]) for pos in range(1, len(items) + 1)
        )
        return [
            (order_id, item, pos, rng.choice([0, 1] * 8 + [-1, 2, 9]))
            for item, pos in zip(items, positions)
        ]

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 10 + 1)
        return rng.sample(rows, len(rows))

    orders = []
    prior_lines = make_order_lines(5000) + [(5001, 1, 1, 0)]
    train_lines = [(5002, 2, 1, 1)]
    for user_id in [-3, 0, *range(1, 28), 2**35]:
        n_orders = 60 if user_id == 1 else rng.choice([1, 2, 5, 6, 9, 15, 16])
        for order_number in range(1, n_orders + 1):
            eval_set = (
                "prior"
                if order_number < n_orders
                else rng.choice(["train", "train", "test"])
            )
            orders.append(
                make_order(
                    order_ids.pop(),
                    user_id,
                    order_number + rng.choice([0] * 10 + [-1, 1]),
                    eval_set,
                )
            )
            for line in make_order_lines(orders[-1][0]):
                correct_table, wrong_table = (
                    (prior_lines, train_lines)
                    if eval_set == "prior"
                    else (train_lines, prior_lines)
                )
                for table in rng.choice(
                    [[correct_table]] * 20
                    + [[wrong_table], [correct_table, wrong_table]]
                ):
                    table.append(line)

    delivered_orders, delivered_lines = [], []
    for index in range(60):
        delivery_id = [1, 2, 5][index // 20]
        sent_at = START_TIME + timedelta(
            days=delivery_id - rng.choice([0, 0, 2.5]), hours=rng.randrange(5)
        )
        existing_order = rng.choice(orders)
        order_id = rng.choice(
            [existing_order[0], 2**34 + index, 2**34 + index, 2**34 + index - 25]
        )
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            user_id = rng.choice(
                [existing_order[1], existing_order[1], 100 + index % 4]
            )
            delivered_orders.append(
                (*make_order(order_id, user_id, 20, "prior"), delivery_id, sent_at)
            )
        for line in make_order_lines(order_id) + make_order_lines(order_id):
            lag = rng.choice([-1, 0, 0, 1]) * timedelta(
                hours=1, microseconds=rng.choice([0, 0, 1])
            )
            line_delivery_id = rng.choice([delivery_id] * 4 + [1, 3, 5])
            delivered_lines.append(
                (*line, rng.choice(["prior", "train"]), line_delivery_id, sent_at + lag)
            )

    products = zip([*product_ids, 50], [None, "", *EDGE_CASE_STRINGS], strict=True)
    raw_records = [
        (file_id, record)
        for file_id, records in enumerate(ARCHIVE.values())
        for record in records
    ]
    return {
        "raw_orders": add_duplicates(orders),
        "raw_order_products_prior": add_duplicates(prior_lines),
        "raw_order_products_train": add_duplicates(train_lines),
        "raw_products": add_duplicates(
            [(*product, rng.randrange(4), rng.randrange(5)) for product in products]
        ),
        "raw_aisles": [(0, "same"), (1, "same"), (1, "same"), (2, None), (9, "unused")],
        "raw_departments": [(0, None), (1, "one"), (1, "one"), (2, " "), (3, "null")],
        "delivered_orders": add_duplicates(delivered_orders),
        "delivered_lines": add_duplicates(delivered_lines)
        + [(*line[:5], 5, line[6]) for line in delivered_lines[:9]],
        "source_files": [(file_id, *file) for file_id, file in enumerate(ARCHIVE)],
        "source_records": [
            (2**40 + 7 * index, *record) for index, record in enumerate(raw_records)
        ],
    }
