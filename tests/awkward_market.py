"""Generator for a small, random market dataset with far more edge cases than real feeds.

All data is synthetic, including the malformed responses. Values are sampled from short lists so
that ties, boundary values and duplicate keys are common. The data is also skewed: one hot ticker
accounts for a third of every table.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from valuescreen.schemas import TABLE_SCHEMAS
from valuescreen.sources.payloads import ACTIONS_HEADER, FEED_SCHEMAS, FEEDS

HOT = "HOT"
TICKERS = [
    *(f"T{number}" for number in range(30)),
    *(
        "007",
        "7",
        "1e3",
        "t1",
        " T1",
        "T1 ",
        "A B",
        "0001.HK",
        "Ünï",
        "𝔘",
        "ｚ",
        'Q"T',
        "\\N",
        "#",
    ),
]
LINE_ITEMS = {
    "income": ["Total Revenue", "Pretax Income", "Net Income", "total revenue"],
    "balance": [
        "Total Assets",
        "Current Assets",
        "Current Liabilities",
        "Long Term Debt",
        "",
    ],
}
PERIODS = [
    date(2021, 12, 31),
    date(2022, 1, 15),
    date(2022, 12, 31),
    date(2023, 12, 31),
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "-",
    "None",
    "NaN",
    "Infinity",
    "1,204.50",
    "1e999",
    "0x10",
    "1d",
    "2\n",
]


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


class EdgeCaseMarketGenerator(random.Random):
    """Generates the eight input tables from a seed. IDs are negative to avoid key collisions."""

    def tables(self) -> dict[str, list[dict]]:
        return {
            "screen_requests": [
                self.request(request_id) for request_id in range(-60, 0)
            ],
            "stock_quotes": self.redelivered(self.quote, 2500),
            "screener_snapshots": self.redelivered(self.snapshot, 500),
            "statement_cells": self.redelivered(self.cell, 3000),
            "corporate_actions": self.redelivered(self.action, 700),
            "annual_earnings": self.redelivered(self.report, 3000),
            "landed_payloads": self.redelivered(self.response, 900),
            "exchange_rates": self.redelivered(self.rate, 200),
        }

    def redelivered(self, make_row, count: int) -> list[dict]:
        rows = [make_row(row_id) for row_id in self.sample(range(-count, 0), count)]
        rows += self.choices(rows, k=count // 5) + rows[:1] * 40
        self.shuffle(rows)
        return rows

    def rarely(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.05 else default

    def ticker(self) -> str:
        return (
            HOT
            if self.random() < 1 / 3
            else self.rarely(self.choice(TICKERS), "", "a\nb")
        )

    def moment(self) -> datetime:
        day = datetime(
            self.randint(2021, 2024), self.randint(1, 12), self.rarely(1, 2, 28)
        )
        seconds = self.choice([0, 0, 300, 1800, 3600, 5400])
        return day + timedelta(
            seconds=seconds, microseconds=self.choice([0, 0, 0, 1, -1])
        )

    def rate(self, rate_id: int) -> dict:
        return {
            "rate_id": rate_id,
            "country": self.rarely("Erewhon", "Oz", "erewhon", "United Marches"),
            "rate_date": self.moment().date(),
            "units_per_base": self.choice([0.5, 2.0, 3.7, 150.0, 0.0, -1.0, None]),
            "fetched_at": datetime(2024, 1, self.randint(1, 2)),
        }

    def request(self, request_id: int) -> dict:
        tickers = [self.ticker() for _ in range(self.choice([0, 1, 2, 3, 6, 40]))]
        return {
            "request_id": request_id,
            "requested_at": self.moment(),
            "tickers_list": self.choice(
                [",".join(tickers)] * 6 + ["V,W, X,Y,Z,U,S,R,T1,,T2"]
            ),
            "screen_year": self.choice(
                ["2023", " 2022 ", "2021", "0000", "FY23", "2023\n", ""]
            ),
        }

    def quote(self, quote_id: int) -> dict:
        ticker = self.ticker()
        return {
            "quote_id": quote_id,
            "ticker": ticker,
            "fetched_at": self.moment(),
            "short_name": self.rarely(f"{ticker} Co", None, " ", f"{ticker[:2]} Co "),
            "sector_disp": self.rarely(
                "Tools" if len(ticker) % 2 else 'Food, "é" ', None, ""
            ),
            "industry_disp": self.rarely(
                "Saws" if len(ticker) > 2 else "Rice", None, ""
            ),
            "country": self.rarely("Erewhon", None, "Erewhon ", "Oz"),
            "market_cap": self.rarely(
                self.randint(1, 6) ** 4 * 2_498_750_000, None, 0, -5
            ),
            "price_to_book": self.rarely(
                self.choice([1.005, 2.675, 2.995, 0.125]), None, -1.0
            ),
            "dividend_yield": self.rarely(
                self.choice([0.00005, 0.02675, 0.04]), None, 0.0
            ),
            "payout_ratio": self.rarely(0.40125, None),
            "trailing_eps": self.rarely(
                self.choice([2.0, 4.0, 5.125, 8.0]), None, 0.0, -2.0
            ),
            "return_on_equity": self.rarely(self.randint(-5, 30) / 100, None),
            "current_ratio": self.rarely(self.choice([1.0, 1.995, 2.0, 2.5]), None),
            "debt_to_equity": self.rarely(self.choice([45.5, 100.5]), None),
            "current_price": self.rarely(
                self.choice([30.0, 59.995, 60.0]), None, 0.0, 0.004, 6e3
            ),
        }

    def snapshot(self, snapshot_id: int) -> dict:
        eps_growth = self.choice(
            ["30%", "29.99%", " +45.5 %", "35", "5e1%", "-", "-%", "40%%", "40% "]
        )
        return {
            "snapshot_id": snapshot_id,
            "ticker": self.ticker(),
            "fetched_at": self.moment(),
            "eps_past_5y": self.rarely(eps_growth, *EDGE_CASE_NUMBERS),
            "lt_debt_eq": self.rarely(
                self.choice(["0.35", ".5", "1.", "-", " 0 "]), *EDGE_CASE_NUMBERS
            ),
        }

    def amount(self) -> float | None:
        return self.rarely(
            self.choice([5e7, 6e8, 1.2e9, 3_001_005_000.0]), None, 0.0, -5e7
        )

    def cell(self, _: int) -> dict:
        statement_kind = self.choice(list(LINE_ITEMS))
        return {
            "ticker": self.ticker(),
            "statement_kind": self.rarely(statement_kind, "cashflow", "income"),
            "line_item": self.choice(LINE_ITEMS[statement_kind]),
            "period_end": self.choice(PERIODS),
            "amount": self.rarely(self.amount(), math.nan),
            "fetched_at": self.moment().replace(month=1, microsecond=0),
        }

    def action(self, _: int) -> dict:
        action_date = (
            self.moment()
            .date()
            .replace(day=1, year=self.rarely(self.randint(2019, 2024), 2003))
        )
        dividend, split_ratio = self.rarely(
            (self.choice([0.25, 0.5]), 0.0), (0.0, 2.0), (0.0, 0.5)
        )
        return {
            "ticker": self.ticker(),
            "action_date": action_date,
            "dividend": self.rarely(dividend, None, -1.0),
            "split_ratio": self.rarely(split_ratio, None, None, -2.0, 1.5),
        }

    def report(self, _: int) -> dict:
        year = self.randint(2010, 2024)
        fiscal_date_ending = self.rarely(
            f"{year}-12-31", None, f"{year}", f"{year}/1", "FY21"
        )
        eps = f"{(year - 2009) * self.choice([0.335, 0.5]):.3f}"
        return {
            "ticker": self.ticker(),
            "fiscal_date_ending": fiscal_date_ending,
            "reported_eps": self.rarely(
                self.rarely(eps, "0", "-0.004", "-3"), *EDGE_CASE_NUMBERS
            ),
            "fetched_at": self.moment().replace(month=1, microsecond=0),
        }

    def response(self, payload_id: int) -> dict:
        feed = self.choice(FEEDS)
        text = self.csv_text() if feed == "actions" else self.json_text(feed)
        malformed_payloads = [
            None,
            "",
            " \r\n",
            text[:-3],
            f"{text}]",
            f"{text},{text}",
            f"[{text}]",
            "{}",
        ]
        return {
            "payload_id": payload_id,
            "ticker": self.ticker(),
            "feed": self.rarely(feed, "Quote", ""),
            "fetched_at": self.moment().replace(year=2024, month=self.choice([3, 12])),
            "payload": (
                self.choice(malformed_payloads) if self.random() < 0.15 else text
            ),
        }

    def json_text(self, feed: str) -> str:
        def maybe_corrupt(value):
            return self.rarely(value, None, "1.5", 7, 7.0, 2**63, True, [1], {"a": 1})

        if feed in LINE_ITEMS:
            periods = [
                *map(str, PERIODS),
                "2023-02-30",
                "2024-1-01",
                "2024-01-01 ",
                "TTM",
            ]
            body = {
                line_item: {
                    period: maybe_corrupt(self.amount())
                    for period in self.sample(periods, 6)
                }
                for line_item in LINE_ITEMS[feed]
            }
            body["Notes"] = maybe_corrupt({})
        elif feed == "earnings":
            reports = [
                {
                    "fiscalDateEnding": maybe_corrupt(row["fiscal_date_ending"]),
                    "reportedEPS": maybe_corrupt(row["reported_eps"]),
                }
                for row in map(self.report, range(self.rarely(40, 0)))
            ]
            body = {
                "annualEarnings": maybe_corrupt(
                    [maybe_corrupt(report) for report in reports]
                )
            }
        else:
            row = self.quote(0) if feed == "quote" else self.snapshot(0)
            body = {
                field.key: maybe_corrupt(row[field.column])
                for field in FEED_SCHEMAS[feed]
            }
            body |= {"symbol": "OTHER", "COUNTRY": 1, "nested": {"currentPrice": 1.0}}
        return json.dumps(
            body, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )

    def csv_text(self) -> str:
        lines = [self.rarely(ACTIONS_HEADER, f"{ACTIONS_HEADER} ", "Date,Dividends")]
        for row in map(self.action, range(self.randint(0, 15))):
            date_str = self.rarely(
                f"{row['action_date']} 00:00:00+08:00", "2023-02-30", "2023-1-1"
            )
            line = f"X,{date_str},{row['dividend']},{row['split_ratio']}"
            lines.append(self.rarely(line, "", lines[-1], f"{line},", f"{line}\r"))
        return self.choice(["\n", "\r\n"]).join(lines + self.choice([[], [""]]))
