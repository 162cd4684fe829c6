"""A seeded generator of small panels covering the edge cases that the table schemas allow.

Values are drawn from short lists to force key collisions and ties in amounts. All content, including
the malformed descriptions, is synthetic test data.
"""

from __future__ import annotations

from datetime import date
from random import Random

from shelfscope import standard
from tests.builders import GROUP_NODE, PRODUCT_NODE, Record, day, sample, weeks

WEEK_IDS = [*range(202445, 202453), 202501, 202502, *range(202504, 202513)]
MONTH_IDS = [202406, 202407, 202408, 202410, 202411, 202412, 202501, 202502, 202503]
STORE_IDS = ["001", "002", "003", "010", "1", "001 ", "é", "Z", "", "𝔸"]
ITEM_IDS = [100, 101, 102, 103, 7, 0, -5, 2**62]
CODES = ["001", "002", "01", "001 ", ""]
TEXTS = [
    "PLAIN COLA 330ML",
    "plain cola 330ml  ",
    ' "QUOTED", with\\ \\" marks ""',
    "two\nlines\r\nand\ra\ttab\n",
    "#hash ÉÑß 漢字 🙂",
    "\\",
    '"',
    "ab",
    " ",
    "",
    "null",
    "LONG " + "SALTED NUTS " * 300,
]
TAGS = [
    *standard.TAGS,
    "L0",
    "L01",
    "L",
    "",
    "l1",
    "L1a",
    "L1\n",
    " L1",
    "🙂1",
    "L" * 14,
]
NODE_IDS = [
    *(GROUP_NODE + offset for offset in (0, 1, 5, 10, 35, 36, 50, 36**12 - 1, 36**12)),
    PRODUCT_NODE + 100,
    3 * GROUP_NODE + 1,
    7,
]
FACTORS = [1, 1, 1, 1, 0, 0.5, 2, 10, 0.333333, -1]
PRICES = [1, 1, 1, 1, 1, 1, 1.005, 1.1, 0.9, 1.2, 1.5, 0.5, 2, 3, 10, 100, 0.004, 0, -1]


class _RandomSampler(Random):
    def pick(self, values: list, null_rate: float = 0.06):
        """Return a random element of ``values``, or None with probability ``null_rate``."""
        return None if self.random() < null_rate else self.choice(values)

    def hot(self, values: list):
        """Like :meth:`pick`, but skewed: the first value is a hot key, returned a third of the time."""
        return values[0] if self.random() < 1 / 3 else self.pick(values)

    def entries(self, values: list, max_length: int) -> list | None:
        return self.pick(
            [[self.pick(values) for _ in range(self.randint(0, max_length))]]
        )

    def period(self) -> Record:
        periodicity = self.choices(["weekly", "monthly", "Weekly"], [60, 38, 2])[0]
        period_ids = MONTH_IDS if periodicity == "monthly" else WEEK_IDS
        return {
            "periodicity": periodicity,
            "period_id": self.pick([*period_ids, 202409], 0.02),
        }

    def with_repeats(self, rows: list[Record]) -> list[Record]:
        return [*rows, *self.choices(rows, k=len(rows) // 10)]


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    rng = _RandomSampler(seed)
    non_unique_tables = {
        "observations": [_random_observation(rng) for _ in range(4000)],
        "markets": [_random_market(rng) for _ in range(25)],
        "store_markets": [_random_membership(rng) for _ in range(700)],
        "store_samples": [_random_sample(rng) for _ in range(500)],
        "hierarchy_nodes": [_random_node(rng) for _ in range(70)],
        "code_texts": [_random_code_text(rng) for _ in range(90)],
        "price_benchmarks": [_random_benchmark(rng) for _ in range(60)],
        "cross_codes": [_random_cross_code(rng) for _ in range(50)],
    }
    tables = {
        **{name: rng.with_repeats(rows) for name, rows in non_unique_tables.items()},
        "periods": _build_periods(),
        "stores": [_random_store(rng, store_id) for store_id in STORE_IDS],
        "products": [_random_product(rng, item_id) for item_id in ITEM_IDS],
        "report_requests": [_random_request(rng, i - 5) for i in range(40)],
        "report_reviews": [
            _random_review(rng, i - 5, non_unique_tables["observations"][:1500])
            for i in range(2500)
        ],
    }
    return _drop_delivery(
        tables, periodicity="weekly", period_id=202505, store_id="002"
    )


def _drop_delivery(
    tables: dict[str, list[Record]], **delivery_key: str | int
) -> dict[str, list[Record]]:
    """Simulate a missing delivery for one sampled store and period; the random data is too dense to have such a gap."""
    return tables | {
        "observations": [
            row
            for row in tables["observations"]
            if not delivery_key.items() <= row.items()
        ],
        "store_samples": [*tables["store_samples"], sample(**delivery_key)],
    }


def _build_periods() -> list[Record]:
    """Build weeks and months with gaps in their ids; the months overlap, and one ends before it starts."""
    months = [
        {
            "periodicity": "monthly",
            "period_id": period_id,
            "period_label": None if month == 7 else f"M{period_id}",
            "start_date": date(2024, month, 1),
            "end_date": date(2024, 1, 1) if month == 4 else date(2024, month + 1, 5),
        }
        for month, period_id in enumerate(MONTH_IDS, start=1)
    ]
    return [*weeks(*WEEK_IDS), *months, {**weeks(202501)[0], "periodicity": "Weekly"}]


def _random_observation(rng: _RandomSampler) -> Record:
    record_type = rng.pick(
        [*["VOLUMETRIC"] * 12, *["AUDIT_DTYPE"] * 7, "VOLUMETRIC ", "volumetric"], 0.02
    )
    store_id = rng.hot([*STORE_IDS, "unknown"])
    price = (
        1 if store_id == STORE_IDS[0] and rng.random() < 0.98 else rng.choice(PRICES)
    )
    units = rng.choice([1, 1, 2, 2, 3, 8, 0.5, 0, -2, 30000])
    value = f"{price * units:.4f}"
    if record_type == "AUDIT_DTYPE":
        slots = [rng.choice([0, 1, 2, -1]), rng.choice([0, 1, 2]), price, units, 9]
    else:
        slots = [units, value, None, None, rng.choice([1, 1, 1.115, 2])]
    return {
        **rng.period(),
        **{f"slot{i}": rng.pick([slot]) for i, slot in enumerate(slots, start=1)},
        "record_type": record_type,
        "store_id": store_id,
        "item_id": rng.hot([*ITEM_IDS, 999]),
        "signature": rng.pick([1, 2, 3, -4]),
        "code_group": rng.pick(["BAR", "BAR", "GEN"]),
        "code": rng.hot(CODES),
        "matched_code_group": rng.pick(["BAR", ""]),
        "code_suffix": rng.pick(["01"], 0.5),
        "conv_factor": rng.pick([1] if store_id == STORE_IDS[0] else FACTORS),
        "modified_flag": rng.pick([0, 0, 0, 0, 1, -2]),
        "loaded_at": day(
            rng.choice([10, 40, 90.99, 91, 200, 366, 401, 420])
            + rng.choice([0, 0, 0.6])
        ),
    }


def _random_store(rng: _RandomSampler, store_id: str) -> Record:
    return {
        "store_id": store_id,
        "channel": rng.pick(["GROC", "GROC", "GROC", "TOBA", "LCON", "HREV", "GROC "]),
        "retailer": rng.pick(["R1", "R2", "r1", "R, Ltd"], 0.15),
        "shop_type": rng.pick(["SUPER", "MINI"], 0.15),
        "country": rng.pick(["XA"], 0.15),
        "area": rng.pick(["North", "South", "Isle"]),
        "store_status": rng.pick(["ACTIVE", ""]),
        "default_weight": rng.pick([0.5, 0.5, 1, 2.345678, 40, 0], 0.1),
    }


def _random_market(rng: _RandomSampler) -> Record:
    return {
        "periodicity": rng.period()["periodicity"],
        "market_id": rng.pick(["M1", "M10", "M2"]),
        "index_id": rng.pick([1, 2]),
        "valid_from": rng.pick([0, 0, 202501]),
        "valid_to": rng.pick([202412, 202501, 999999, 999999]),
        "market_label": rng.pick(["North", "north", "Été", ""], 0.2),
    }


def _random_membership(rng: _RandomSampler) -> Record:
    market = {
        "market_id": rng.pick(["M1", "M10", "M2", "M3"]),
        "index_id": rng.pick([1, 2]),
    }
    return {**rng.period(), **market, "store_id": rng.hot(STORE_IDS)}


def _random_sample(rng: _RandomSampler) -> Record:
    sample = {
        "sample_id": rng.pick([2, 10, -1]),
        "sample_weight": rng.pick([0, 0.5, 1.125, 0.004, 7.5], 0.2),
    }
    return {**rng.period(), **sample, "store_id": rng.hot(STORE_IDS)}


def _random_product(rng: _RandomSampler, item_id: int) -> Record:
    attributes = [
        {"attribute_id": attribute_id, "attribute_value": value}
        for attribute_id in (1015, 1016, 1043, 1318, 1318, 1332, 9999, None)
        for value in ("9", "10", "12,5", "N/A", "-1", "é", None)
    ]
    return {
        "item_id": item_id,
        "item_type": rng.pick(["SINGLE", "MULTIPACK"]),
        "item_name": rng.pick(TEXTS),
        "module_id": rng.pick([10, 11, 12]),
        "module_name": rng.pick(["COLA", "NUTS"]),
        "supergroup_id": rng.pick([1, 2]),
        "supergroup_name": rng.pick(["DRINKS", "SNACKS"]),
        "item_attributes": rng.entries(attributes, 9),
    }


def _random_node(rng: _RandomSampler) -> Record:
    return {
        "item_id": rng.pick([*ITEM_IDS, 999]),
        "hierarchy_id": rng.pick([1, 2, 3]),
        "node_id": rng.pick(NODE_IDS),
    }


def _random_code_text(rng: _RandomSampler) -> Record:
    key = {"signature": rng.pick([1, 2, 3, -4, 5]), "code": rng.pick(CODES)}
    if rng.random() < 0.35:
        return {**key, "text_kind": "DESCRIPTION", "description": rng.pick(TEXTS)}
    return {
        **key,
        "text_kind": "SUFFIX",
        "code_group": rng.pick(["BAR", "BAR", "GEN"]),
        "valid_from": rng.pick([0, 202412, 202501, 202502]),
        "valid_to": rng.pick([202412, 202501, 999999]),
        "description_suffix": rng.pick(["NEW", "OLD", ""]),
    }


def _random_benchmark(rng: _RandomSampler) -> Record:
    keys = [
        *map(str, ITEM_IDS * 2),
        "0100",
        " 100 ",
        "+101",
        "100\n",
        "\t7",
        "7.0",
        "1e2",
        "",
        "9" * 19,
    ]
    return {
        "item_key": rng.pick(keys),
        "key_type": rng.pick([*["_NAN_"] * 9, "_nan_"]),
        "store_group": rng.pick(["XA:SUPER", "XA:MINI"], 0.25),
        "mean_price": rng.pick(PRICES, 0.1),
    }


def _random_cross_code(rng: _RandomSampler) -> Record:
    factor = rng.pick([*FACTORS, 0.000001, 100], 0.15)
    return {
        "item_id": rng.pick(ITEM_IDS),
        "code_key": rng.pick([0, -3, -4, 5]),
        "conv_factor": factor,
    }


def _random_request(rng: _RandomSampler, request_id: int) -> Record:
    return {
        "request_id": request_id,
        "periodicity": rng.pick([*["weekly", "monthly"] * 5, "Weekly"]),
        "period_to": rng.pick([202412, 202503, 202506, 999999, 1]),
        "periods_back": rng.pick([1, 2, 3, 6, 2**31 - 1, 0, -1]),
        "selection_mode": rng.pick(["TAG", "TAG", "TAG", "tag", "ITEM"]),
        "channels": rng.entries(["GROC", "TOBA", "LCON", "GROC "], 5),
        "tags": rng.entries(TAGS, 6),
        "hierarchy_ids": rng.entries([1, 2, 3, 4], 4),
        "item_ids": rng.entries([*ITEM_IDS[:5], 999], 4),
    }


def _random_review(
    rng: _RandomSampler, review_id: int, observations: list[Record]
) -> Record:
    observation = observations[0] if rng.random() < 1 / 3 else rng.choice(observations)
    key_columns = [
        "periodicity",
        "period_id",
        "store_id",
        "record_type",
        "code_group",
        "code",
        "item_id",
    ]
    return {
        **{column: rng.pick([observation[column]], 0.01) for column in key_columns},
        "review_id": review_id,
        "fact_price": rng.pick([1, observation["slot3"] or 1, rng.choice(PRICES)]),
        "comments": rng.pick(TEXTS, 0.2),
        "corrected_price": rng.pick(PRICES, 0.3),
        "corrected_factor": rng.pick(FACTORS, 0.5),
        "reviewed_at": day(rng.choice([5, 100, 100, 500])),
    }
