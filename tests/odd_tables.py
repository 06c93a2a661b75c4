"""A small edge-case dataset. All data, including the corrupted invoice text, is synthetic.

Values are sampled from short lists to produce key collisions, duplicate rows and amounts exactly on thresholds.
"""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from billsieve import schemas
from billsieve.functions.x12 import BYTE_ORDER_MARK

TABLES = {
    "edi_files": schemas.EDI_FILES,
    "invoice_lines": schemas.INVOICE_LINES,
    "po_receipts": schemas.PO_RECEIPTS,
    "receipt_exports": schemas.RECEIPT_EXPORTS,
    "run_schedule": schemas.RUN_SCHEDULE,
    "instalment_lines": schemas.INVOICE_LINES,
    "instalment_receipts": schemas.PO_RECEIPTS,
}

ORDERS = [f"PO{number}" for number in range(1, 40)]
EDGE_CASE_ORDERS = [
    "po1",
    "PO1 ",
    " PO1",
    "",
    "Christmas",
    "christmas ",
    "PO😀",
    "PO～",
    "P'O",
    'P,"O',
    "Éß",
    "#1",
    "P1",
]
SKUS = ["A", "B", "C", "D", "007"]
EDGE_CASE_SKUS = ["a", "A ", "0", "0 ", "", "Deleted", "deleted", "É", "E", "F"]
PRICES = [2.5, 2.5, 2.5, 100.0, 103.0, 97.0, 3.0, 3.09, 1.1, 30.0]
EDGE_CASE_PRICES = [
    0.0,
    -0.0,
    -2.5,
    0.125,
    1.005,
    1.015,
    5e-7,
    4e-7,
    0.333333333,
    25.0,
    1e12,
    9.99e11,
    99999999.999999,
]
DAYS = [date(2020, 1, 28) + timedelta(days=offset) for offset in range(4)]
EDGE_CASE_DAYS = [
    date(2019, 12, 31),
    date(2020, 1, 1),
    date(2019, 11, 30),
    date(2019, 12, 1),
    date(1500, 3, 1),
]
INBOX_DAYS = [date(2020, 2, 3), date(2020, 2, 7), date(2020, 2, 12), date(2020, 1, 31)]
INBOX_START_TIME = datetime(2020, 2, 3, tzinfo=UTC)
EDGE_CASE_NUMBERS = [
    "",
    " ",
    " 7 ",
    "+7",
    "1.0",
    "1e2",
    "NaN",
    "1,5",
    "7\n",
    "\t7",
    "٧",
    "2147483648",
    "1e999",
    "1.5d",
]
# Pack size followed by the ordered, received and remaining quantities.
RECEIPT_COUNTS = [(1, 10, 10, 0)] * 4 + [
    (1, 10, 8, 2),
    (1, 10, 8, 0),
    (12, 2, 2, 0),
    (6, 10, 12, -2),
]
EXTREME_COUNTS = [(2**31 - 1,) * 4, (-(2**31),) * 4]
EDGE_CASE_FILENAMES = [
    "810_.txt",
    "810_a b.txt",
    "810_a+b.txt",
    "810_a%20b.txt",
    "810_%.txt",
    "810_1_.txt",
    "810_%1%.txt",
    "810_[1].txt",
    "810_a\\b.txt",
    "810_é😀.txt",
    "810___.txt",
    "810_a:b.txt",
    "810_a/b.txt",
    "810_a,b.txt",
    "810_A.TXT",
    "810-1.txt",
    "850_1.txt",
    "810_1.txt.gz",
    "_810_1.txt",
    ".hidden",
    "810_*.txt",
    "810_%_%2.txt",
]


class _TableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, typical_values: list, edge_cases: list, nullable: bool = False):
        draw = self.random.random()
        if nullable and draw < 0.03:
            return None
        return self.random.choice(edge_cases if draw < 0.15 else typical_values)

    def rarely(self, default: str, *edge_cases: str) -> str:
        return (
            self.random.choice(edge_cases) if self.random.random() < 0.04 else default
        )

    def arrival(self) -> datetime:
        return INBOX_START_TIME + timedelta(
            hours=6 * self.random.randrange(52), microseconds=self.pick([0], [1, -1])
        )

    def stored_file(self, name: str) -> list[tuple]:
        header = (
            self.pick(ORDERS, EDGE_CASE_ORDERS, True),
            self.pick([f"I{number}" for number in range(600)], ["", "i1", "I1"], True),
            self.pick(
                [*DAYS, date(2019, 12, 20)],
                [*EDGE_CASE_DAYS, date(2020, 2, 1), date(2021, 1, 1), *INBOX_DAYS],
                True,
            ),
            self.pick(["DI"], ["CR", "CR", "di", "DI ", ""], True),
        )
        rows = []
        for _ in range(self.random.randint(1, 7)):
            quantity = self.pick([10, 10, 8, 12, 24], [0, -2, 1, 2**31 - 1], True)
            price = self.pick(
                PRICES, [*EDGE_CASE_PRICES, float("nan"), float("inf")], True
            )
            total = self.pick(
                [(quantity or 0) * (price or 0)], [25.01, 25.02, 0.0], True
            )
            description = self.pick(
                ["blue glove, L", "red hose, 5 m"],
                ["", "größe 耐熱", "x " * 400, "a\nb"],
                True,
            )
            order = self.pick([header[0]], [header[0]] * 9 + ["PO2"])
            unit = self.pick(["EA"], ["CA", "ea", ""], True)
            row = (
                name,
                order,
                *header[1:],
                quantity,
                price,
                total,
                description,
                self.pick(SKUS, EDGE_CASE_SKUS, True),
                unit,
            )
            rows += [row] * self.pick([1], [1, 2])
        return rows

    def invoice_lines(self) -> list[tuple]:
        files = [
            self.stored_file(name)
            for name in [f"810_{number}.txt" for number in range(160)]
            + EDGE_CASE_FILENAMES[::2]
        ]
        for number, rows in enumerate(self.random.choices(files[:20], k=30)):
            copied_rows = self.random.choice(
                [rows, rows, rows[::-1], rows[1:], rows + rows[:1]]
            )
            files.append([(f"810_copy{number}_r.txt", *row[1:]) for row in copied_rows])
        resent_line = (
            "PO1",
            "I1",
            DAYS[0],
            "DI",
            10,
            2.5,
            25.0,
            "mens glove",
            "A",
            "EA",
        )
        files += [
            [(f"810_again{count}.txt", *resent_line)] * count for count in (1, 2, 3)
        ]
        return [row for rows in files for row in rows]

    def receipt(self, days: list[date]) -> tuple:
        counts = self.pick(RECEIPT_COUNTS, RECEIPT_COUNTS + EXTREME_COUNTS)
        return (
            self.pick(ORDERS[:34], EDGE_CASE_ORDERS[::2], True),
            self.pick(
                ["Open", "Closed"],
                ["Cancelled", "Cancelled", "CANCELLED", "", " ", "a\r\nb"],
                True,
            ),
            self.pick(
                SKUS[:4],
                [*EDGE_CASE_SKUS[:-2], "Deleted", "Deleted", "Deleted", "007"],
                True,
            ),
            self.pick(days, EDGE_CASE_DAYS, True),
            self.pick(["EA"], ["CA", "EA ", ""], True),
            *(
                self.pick([count], [count, count, 0, -1, 3, 10**6], True)
                for count in counts
            ),
            self.pick(PRICES, EDGE_CASE_PRICES, True),
        )

    def po_receipts(self) -> list[tuple]:
        rows = [
            (*self.receipt(DAYS), self.pick(["r1.csv", "r2.csv"], ["R3.csv", ""], True))
            for _ in range(260)
        ]
        return rows + rows[:20] + 2 * [row for row in rows if row[5] == 2**31 - 1]

    def receipt_exports(self) -> list[tuple]:
        bad_dates = [
            "2020-02-30",
            "2020-2-3",
            " 2020-02-03 ",
            "0000-01-01",
            "20200203",
            "2020-02-03T00",
            "",
        ]
        deliveries = sorted(
            {
                (f"r{self.random.randrange(1, 25)}.csv", self.arrival())
                for _ in range(40)
            }
        )
        rows = []
        for name, arrived_at in deliveries:
            days = [day for day in INBOX_DAYS if day <= arrived_at.date()]
            for row_no in range(1, self.random.choice([2, 2, 9, 14])):
                fields = [
                    None if value is None else str(value)
                    for value in self.receipt(days)
                ]
                fields[3] = self.rarely(fields[3], *bad_dates)
                fields[5:] = [
                    self.rarely(value, *EDGE_CASE_NUMBERS) for value in fields[5:]
                ]
                rows.append((name, arrived_at, row_no, *fields))
        return rows

    def invoice_segments(self) -> list[str]:
        day = f"{self.random.choice(INBOX_DAYS):%Y%m%d}"
        day = self.rarely(
            day, "20200230", "200131", " 20200203", "00000101", "00010101"
        )
        invoice_number = self.pick([f"N{n}" for n in range(90)], ["", "N1", "N1", "N1"])
        order = (
            "PO1"
            if invoice_number == "N1"
            else self.pick(ORDERS, [*EDGE_CASE_ORDERS, "PO99"])
        )
        header = f"BIG*{day}*{invoice_number}**{order}***{self.pick(['DI'], ['CR', 'di', ''])}"
        segments = [
            self.rarely(
                header,
                "BIG",
                f"BIG*{day}",
                f"BIG*{day}*N1**PO1",
                "big" + header[3:],
                " " + header,
            )
        ]
        for _ in range(self.random.randrange(3)):
            segments.append(
                self.pick(
                    [f"REF*OI*N{self.random.randrange(95)}"],
                    ["REF*OI", "REF*OI*", "REF*BM*N1"],
                )
            )
        for line_no in range(self.random.choice([0, 1, 1, 2, 3, 4])):
            quantity = self.pick(["10", "8"], [" 12 ", "+24", "-2", "0", "0010"])
            quantity = self.rarely(quantity, "", "1.0", "2147483648", "\t1")
            price = self.pick(
                ["2.5", "100", "3.09"],
                ["", ".5", "12.", "1.2E1", " 0.125 ", "1.015", "-0", "1e15"],
            )
            price = self.rarely(
                price, " ", "NaN", "1.5d", "1,5", "1e999", "0x10", "Infinity", "."
            )
            item = f"IT1*{line_no}*{quantity}*EA*{price}**VN*{self.pick(SKUS, EDGE_CASE_SKUS)}"
            segments.append(
                self.rarely(
                    item, "IT1", "IT1*1*10*EA*2.5", "IT1 " + item[3:], item + "*more"
                )
            )
            edge_case_segments = [
                ["PID*F****"],
                ["PID*F****耐熱 😀"],
                ["CTP**RES*3*1*EA"],
                [],
            ]
            segments += self.pick([["PID*F****men's glove"]], edge_case_segments)
        return segments

    def invoice_text(self) -> str:
        sender = self.pick(["ONE  ", "TWO", "THREE"], [" ONE", "one", "", "RARE"])
        control_no = f"{self.random.randrange(99_980, 100_030):09}"
        control_no = self.pick(
            [control_no], ["7", " 8 ", "x", "1234567890", "999999999"]
        )
        segments = [
            self.rarely(
                f"ISA*0**0**ZZ*{sender}*ZZ*BUYER*1*1*U*4*{control_no}*0",
                "ISA*0",
                "GS*IN",
            ),
            "ST*810*1",
        ]
        for _ in range(self.pick([1], [1, 2, 3])):
            segments += self.invoice_segments()
        item_count = sum(segment.startswith("IT1") for segment in segments)
        trailers = [
            f"TDS*{2500 * item_count}",
            f"CTT* {item_count}",
            f"SE*{len(segments) + 2}*1",
        ]
        segments += [
            self.rarely(trailer, "TDS", "SE*x", "ST*810", "CTT*99999999999999999999")
            for trailer in trailers
        ]
        text = self.pick(["~", "~\r\n"], ["~\n", "~\r"]).join(segments) + self.pick(
            ["~"], ["", "~~"]
        )
        pos = self.random.randrange(len(text))
        corrupted = [
            BYTE_ORDER_MARK + text,
            BYTE_ORDER_MARK * 2 + text,
            text[:pos] + "\r\n" + text[pos:],
            text[:pos],
            "",
        ]
        return self.pick([text], corrupted)

    def edi_files(self) -> list[tuple]:
        names = [f"810_{number}.txt" for number in range(140, 330)]
        deliveries = sorted(
            {
                (self.pick(names, EDGE_CASE_FILENAMES), self.arrival())
                for _ in range(230)
            }
        )
        resent_text = (
            f"BIG*{DAYS[0]:%Y%m%d}*I1**PO1***DI~"
            + "IT1*1*10*EA*2.5000004**VN*A~PID*F****men's glove~" * 2
        )
        resent_files = [
            (f"810_again{count}.txt", INBOX_START_TIME, resent_text)
            for count in (1, 2, 3)
        ]
        return [
            (*delivery, self.invoice_text()) for delivery in deliveries
        ] + resent_files

    def run_schedule(self) -> list[tuple]:
        start_times = [
            INBOX_START_TIME + timedelta(hours=hours)
            for hours in (-30, 0, 6, 6, 48, 120, 126, 240, 330, 700)
        ]
        flags = ["N", "Y", None, "y", "N", "N", "Y", "N", "Y", "N"]
        return list(
            zip(
                self.random.sample(range(100), len(start_times)),
                start_times,
                flags,
                strict=True,
            )
        )

    instalment_lines, instalment_receipts = invoice_lines, po_receipts


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write each table to a Parquet file in `folder`. Omitted tables are written with no rows."""
    for name, schema in TABLES.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    generator = _TableGenerator(seed)
    return write_tables(folder, **{name: getattr(generator, name)() for name in TABLES})
