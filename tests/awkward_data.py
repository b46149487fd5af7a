"""Small edge-case datasets with many nulls, ties, duplicates and malformed values.

All names, addresses, numbers and corrupt files are synthetic test data.
"""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NUMBERS = [
    *(
        None,
        "",
        " ",
        "0",
        "-0",
        "1",
        "2.5",
        "3",
        "12",
        "14.25",
        "15",
        "900",
        "-4",
        "-.5",
        "380.",
    ),
    *(
        "+7",
        " 8 ",
        "\t8",
        "8\n",
        "1e3",
        "2E-2",
        "1e999",
        "5.0",
        "5.00",
        "NaN",
        "Infinity",
        "1d",
    ),
    *("0x1p3", "1,250.5", "１２", "$5", "."),
]
CHARGES = [
    *NUMBERS,
    *(
        "$1,234.50",
        "SGD -50.00",
        "approx. 45",
        "2 x 80",
        "1.250.00",
        "12,34",
        "S$1,234,567",
        "n/a",
    ),
    *(
        "45.00 incl. tax",
        "1234,567",
        "SGD .75",
        "- 5",
        "-.,5",
        "a,5",
        "1, 234",
        "SSGD$9",
        "5-",
    ),
]
ZONES = [
    None,
    "",
    "East-1",
    "East-1",
    "East-1",
    "east-1",
    "East-1 ",
    "West-2",
    "West-2",
    "Ｚ",
    "🚧",
]
BILLING_VALUES = {
    "account_id": [
        *(None, "", " ", "7", "007", "007 ", "é"),
        *["42"] * 12,
        *map(str, range(100, 120)),
    ],
    "meter_id": [None] * 150 + ["", " "] * 30 + [f"M{n}" for n in range(150)] + ["m1"],
    "service_zone": ZONES,
    "customer_name": [
        None,
        "",
        "Ada Vell",
        "Vell, Ada",
        'Ada "Zix" Vell',
        "Ｚed",
        "🚧",
    ],
    "address": [None, "1 Mill Road", "1 Mill Road, #01-02", " 2 Weir Lane "],
    "contact_number": [None, "", "123", "1234", "12345", "0000 1111", "🚧🚧🚧", " 12 "],
    "billing_period": [
        *(
            None,
            "",
            " ",
            "2024-13",
            "0000-00",
            "2024-1",
            "2024-05\n",
            "2023-12",
            "2025-01",
        ),
        *[f"2024-{month:02}" for month in range(1, 13)] * 2,
    ],
    "amount_billed": NUMBERS,
    "payment_status": [
        None,
        "",
        "PAID",
        "paid",
        "Paid ",
        "pend",
        "PENDING",
        "overdue",
        "payé",
    ],
    "consumption_value": NUMBERS,
    "consumption_unit": [None, "L", "l", "L ", "m3", "m3", "M3"],
    "tariff_code": [None, "DOM"],
}
# Per contractor: CSV header, raw table columns (None if the same as the header) and date format.
CONTRACTORS = {
    "A": (
        "work_order_id site_location work_description date_completed cost_sgd",
        None,
        "{y}-{m}-{d}",
    ),
    "B": (
        "WO_Number Location Desc CompletionDate Amount",
        "wo_number location desc_text completiondate amount",
        "{d}/{m}/{y}",
    ),
    "C": ("id loc_id notes completed_on charge", None, "{y}/{m}/{d}"),
    "D": ("ref_no area job_summary finished total_charge", None, "{m}-{d}-{y}"),
}
DAYS = [
    *["2024 01 05", "2024 02 29", "2024 11 30", "2024 12 01"] * 3,
    *(
        "2023 02 29",
        "2024 13 01",
        "2024 1 5",
        "0000 01 01",
        "1582 10 10",
        "24 01 05",
        "２０２４ 01 05",
    ),
]
INVOICE_DATES = [
    None,
    "2024-01-05",
    "2024-02-30",
    "2024-11-30",
    "2024-1-5",
    "2024-11-30 ",
]
TIMES = [
    datetime(2025, 3, 1, tzinfo=UTC) + timedelta(days=days, microseconds=micros)
    for days in (-40, -1, 0, 9)
    for micros in (-1, 0, 1, 5, 3_600_000_000)
]

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_PROVENANCE_FIELDS = [("_ingest_ts", _TIMESTAMP_TYPE), ("_source_file", pa.string())]
_DELIVERY_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("arrived_at", _TIMESTAMP_TYPE),
        ("file_text", pa.string()),
    ]
)


def _string_fields(names) -> list[tuple]:
    return [
        (name, pa.string())
        for name in (names.split() if isinstance(names, str) else names)
    ]


def _raw_columns(contractor_id: str) -> str:
    header, renamed_columns, _ = CONTRACTORS[contractor_id]
    return renamed_columns or header


def _integer_fields(names: str) -> list[tuple]:
    return [(name, pa.int64()) for name in names.split()]


_LINE_FIELDS = [
    *_integer_fields("line_no"),
    *_string_fields("description"),
    *_integer_fields("qty"),
    ("unit_cost", "double"),
]
_INVOICE_FIELDS = [
    *_string_fields("invoice_id cost_center"),
    ("vendor", pa.struct(_string_fields("id name"))),
    *_string_fields("site_zone currency invoice_date project_code"),
    ("line_items", pa.list_(pa.struct(_LINE_FIELDS))),
]
_META_FIELDS = _string_fields("extract_id") + _integer_fields(
    "page total_pages record_count"
)

SCHEMAS = {
    "billing_raw": pa.schema(_string_fields(BILLING_VALUES) + _PROVENANCE_FIELDS),
    "erp_invoice_raw": pa.schema(
        [
            *_PROVENANCE_FIELDS,
            ("meta", pa.struct(_META_FIELDS)),
            ("data", pa.list_(pa.struct(_INVOICE_FIELDS))),
        ]
    ),
    **{
        f"contractor_{contractor_id.lower()}_raw": pa.schema(
            _string_fields(_raw_columns(contractor_id))
            + _string_fields("contractor_id")
            + _PROVENANCE_FIELDS
        )
        for contractor_id in "ABC"
    },
    **dict.fromkeys(
        ["billing_files", "erp_files", "contractor_files"], _DELIVERY_SCHEMA
    ),
}


def write(data_dir: Path, datasets: dict[str, list[dict]]) -> str:
    """Write each dataset as a Parquet file, using an empty table for any that are omitted."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(datasets.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def append_part_file(data_dir: Path, datasets: dict[str, list[dict]]) -> str:
    """Like `write`, but append a Parquet part file to each dataset's directory."""
    for name, schema in SCHEMAS.items():
        dataset_dir = data_dir / f"{name}.parquet"
        dataset_dir.mkdir(parents=True, exist_ok=True)
        part_path = dataset_dir / f"part-{len(list(dataset_dir.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(datasets.get(name, []), schema), part_path)
    return str(data_dir)


def split(
    datasets: dict[str, list[dict]], num_batches: int
) -> list[dict[str, list[dict]]]:
    """Split the rows round-robin into batches, ignoring their timestamps."""
    return [
        {name: rows[n::num_batches] for name, rows in datasets.items()}
        for n in range(num_batches)
    ]


def generate_datasets(seed: int) -> dict[str, list[dict]]:
    generator = _DataGenerator(seed)
    bills = [generator.bill() | generator.landed("land_billing") for _ in range(900)]
    datasets = {
        "billing_raw": generator.repeated(bills),
        "erp_invoice_raw": [
            generator.page()
            | {
                "_source_file": f"land_erp/{n}.json",
                "_ingest_ts": generator.choice(TIMES),
            }
            for n in range(40)
        ],
        **{
            f"contractor_{contractor_id.lower()}_raw": generator.landed_reports(
                contractor_id
            )
            for contractor_id in "ABC"
        },
        "billing_files": generator.csv_files(
            "land_billing", generator.bill, "read_type"
        ),
        "erp_files": generator.json_files(),
        "contractor_files": [
            file
            for contractor_id in CONTRACTORS
            for file in generator.report_files(contractor_id)
        ],
    }
    for name in ("billing_files", "erp_files", "contractor_files"):
        first_file = datasets[name][0]
        datasets[name] += [
            first_file | {"file_path": path} for path in ("elsewhere/1", "no-folder")
        ]
    return datasets


class _DataGenerator(random.Random):
    def pick(self, options: dict[str, list]) -> dict:
        return {name: self.choice(values) for name, values in options.items()}

    def sometimes(self, value, probability: float = 0.9):
        return value if self.random() < probability else None

    def repeated(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def landed(self, landing_dir: str) -> dict:
        ingest_ts = self.choice(TIMES)
        file_number = self.randrange(4)
        return {
            "_ingest_ts": ingest_ts,
            "_source_file": f"{landing_dir}/{file_number}.csv",
        }

    def bill(self) -> dict:
        bill = self.pick(BILLING_VALUES)
        if bill["meter_id"] and bill["meter_id"].strip() and self.random() < 0.8:
            bill["meter_id"] = f"own-{bill['account_id']}"
        return bill

    def report(self, contractor_id: str, columns: str) -> dict:
        _, _, date_format = CONTRACTORS[
            self.choice([contractor_id] * 16 + [*CONTRACTORS])
        ]
        date_str = date_format.format(
            **dict(zip("ymd", self.choice(DAYS).split(), strict=True))
        )
        values = (
            self.choice([None, "", " ", *(f"W{n}" for n in range(25))]),
            self.choice([*ZONES[:-1], "Works-only"]),
            self.choice(
                [None, "Flush main", 'Fit 2" collar, then test', "back\\slash"]
            ),
            self.choice(
                [date_str] * 12
                + [None, f" {date_str}", f"{date_str} 10:00", f"{date_str}\n"]
            ),
            self.choice(CHARGES),
        )
        return dict(zip(columns.split(), values, strict=True))

    def landed_reports(self, contractor_id: str) -> list[dict]:
        landing_dir = f"land_contractor_{contractor_id.lower()}"
        columns = _raw_columns(contractor_id)
        reports = [
            self.report(contractor_id, columns) | self.landed(landing_dir)
            for _ in range(300)
        ]
        return self.repeated(
            [report | {"contractor_id": contractor_id} for report in reports]
        )

    def report_files(self, contractor_id: str) -> list[dict]:
        landing_dir = f"land_contractor_{contractor_id.lower()}"
        header = CONTRACTORS[contractor_id][0]
        return self.csv_files(
            landing_dir, lambda: self.report(contractor_id, header), "Crew. size"
        )

    def page(self, with_added_fields: bool = False) -> dict:
        meta_options = {
            "extract_id": [None, "", "X1", "X2", "X3", "X4", "X5"],
            "page": [None, -1, 0, 1, 2, 3, 9],
            "total_pages": [None, None, -2, 0, 3, 3, 5],
            "record_count": [None, 0, 3, 5],
        }
        invoices = [
            self.sometimes(self.invoice(with_added_fields))
            for _ in range(self.randrange(9))
        ]
        return {
            "meta": self.sometimes(self.pick(meta_options)),
            "data": self.sometimes(invoices),
        }

    def invoice(self, with_added_fields: bool) -> dict:
        invoice_options = {
            "invoice_id": [
                None,
                None,
                "",
                " ",
                *["HOT"] * 20,
                *(f"I{n}" for n in range(50)),
            ],
            "cost_center": [None, "CC-1"],
            "site_zone": [*ZONES[:-2], "Invoices-only"],
            "currency": [None, "", " ", "SGD", "sgd", "USD"],
            "invoice_date": INVOICE_DATES,
            "project_code": [None, "", "P1", "P2", "P3"],
        }
        vendor_options = {
            "id": [None, "", *(f"V{n}" for n in range(60))],
            "name": [
                None,
                "",
                " ",
                "Acme",
                "ACME ",
                "acme",
                *(f"Firm {n}" for n in range(150)),
            ],
        }
        line_options = {
            "line_no": [None, 1, 2, 3],
            "description": [None, "pipe\nØ150", 'a "valve"'],
            "qty": [None, -1, 0, 2, 7],
            "unit_cost": [None, 0.1, 19.99, 250],
        }
        if with_added_fields:
            invoice_options |= {
                "payment_terms": [None, "NET30"],
                "po_number": ["PO-1", "", 12],
            }
            vendor_options |= {"tax_registered": [None, True, False]}
            line_options |= {"tax_rate": [None, 0, 0.09]}
        else:
            invoice_options |= {"po_number": [None, 4711]}
            vendor_options |= {"tax_registered": [None]}
        line_items = [
            self.sometimes(self.pick(line_options)) for _ in range(self.randrange(4))
        ]
        nested_fields = {
            "vendor": self.sometimes(self.pick(vendor_options)),
            "line_items": self.sometimes(line_items),
        }
        return self.pick(invoice_options) | nested_fields

    def json_files(self) -> list[dict]:
        files = []
        for _ in range(30):
            arrived_at = self.choice(TIMES)
            page = self.page(
                with_added_fields=arrived_at >= datetime(2025, 3, 1, tzinfo=UTC)
            )
            format_options = {
                "indent": [None, 2],
                "sort_keys": [True, False],
                "ensure_ascii": [True, False],
            }
            files.append((arrived_at, json.dumps(page, **self.pick(format_options))))
        valid_json = '{"meta": {"page": 1}, "data": [{"invoice_id": "LOST", "only_in_damaged": 1}]}'
        malformed_texts = [
            *("", " \n\t", "\ufeff", "Try again later.", "null", "7", "{}"),
            '{"error": {"code": 503}}',
            *(
                valid_json[:-1],
                valid_json[:40],
                f"{valid_json} x",
                f"{valid_json}}}",
                valid_json * 2,
                f"[{valid_json}]",
            ),
            valid_json.replace('"', "'"),
        ]
        files += [(self.choice(TIMES), text) for text in malformed_texts]
        return [
            {
                "file_path": f"land_erp/{n}.json",
                "arrived_at": arrived_at,
                "file_text": text,
            }
            for n, (arrived_at, text) in enumerate(files, start=37)
        ]

    def csv_files(self, landing_dir: str, make_record, added_column: str) -> list[dict]:
        texts = [self.csv_text(make_record, added_column) for _ in range(16)]
        texts += [texts[0], "", "\ufeff", " \r\n\n", ",".join(make_record())]
        file_names = ["3.csv", "_hidden.csv", "a b+c%20:[é].csv.gz", "sub/4.csv"]
        file_names += [f"{n}.csv" for n in range(4, len(texts))]
        return [
            {
                "file_path": f"{landing_dir}/{name}",
                "arrived_at": self.choice(TIMES),
                "file_text": text,
            }
            for name, text in zip(file_names, texts, strict=True)
        ]

    def csv_text(self, make_record, added_column: str) -> str:
        columns = [*make_record(), added_column]
        header = self.sample(columns, len(columns) - self.choice([0, 0, 1]))
        lines = [[self.choice([name, name.upper()]) for name in header]]
        lines[0] += self.choice([[], [], [], [""], [header[0]]])
        for _ in range(self.randrange(1, 25)):
            record = make_record() | {added_column: "007"}
            fields = [(record[name] or "").replace("\n", "") for name in header]
            lines.append(
                self.choice(
                    [fields] * 20 + [fields[:-2], [*fields, "x", "y"], ["", ""]]
                )
            )

        buffer = io.StringIO(newline="")
        line_end = self.choice(["\n", "\r\n"])
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        buffer.write(self.choice(["", "", "\ufeff"]))
        for fields in lines:
            buffer.write(self.choice([""] * 8 + [line_end, f" \t{line_end}"]))
            csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerow(
                fields
            )
        return buffer.getvalue().removesuffix(self.choice(["", line_end]))
