"""A small shop dataset of edge cases: rows satisfy column types and keys but few other constraints.

All people, addresses and corrupted payloads are synthetic test data.
"""

from __future__ import annotations

from tests.support import (
    SHEET_HEADER,
    make_export_rows,
    make_rate_body,
    make_sheet_body,
)
from tillbook import schemas

LARGE_BIGINT = 9_000_000_000_000_000_000

CUSTOMERS = [
    (1, 'Ada "Ace" Obi, Jr.', "ada@mail.example", "Ikeja", "Lagos", "2025-01-01"),
    (2, " ada  obi ", "ADA@mail.example ", "", "Lagos", "2025-01-02"),
    (3, "Back\\slash\nLine\r\nBreak\r", None, None, None, "2025-01-03"),
    (4, "ẸMẸKA 🌸", "", " ikeja", "LAGOS", "2025-01-04"),
    (5, "ẹmẹka\t🌸", "ada@mail.example", "Ikeja ", "Lagos", "2025-01-05"),
    (6, "", " ", "NULL", "", "1999-12-31"),
    (-7, "#hash\\", " ", "Ikeja", None, "2025-01-07"),
    (LARGE_BIGINT, '"', "big@mail.example", "Ikeja", "Ogun", "2025-01-08"),
]

PRODUCTS = [
    (1, "Kettle", "Home", "10.00", 0),
    (2, "Kettle", "home", "0.00", 2_147_483_647),
    (3, 'Pan 12", red', "Home ", "2.50", 7),
    (4, "", "", "99999999.99", -3),
    (5, "Never sold", "Quiet", "1.00", 1),
    (LARGE_BIGINT, "Big id", "Home", "1.25", 4),
]

ORDERS = [
    (1, 1, "2025-01-31 23:59:59.999999", "paid"),
    (2, 1, "2025-01-31 23:59:59.999999", "cancelled"),
    # This local time does not exist in zones that start daylight saving time that night.
    (3, 2, "2025-03-09 02:30:00", "delivered"),
    (4, 3, "2025-04-01 00:00:00", "Paid"),
    (5, 404, "2025-05-15 12:00:00", "shipped"),
    (-6, -7, "2026-10-02 00:00:00", ""),
    (7, 4, "2026-10-01 23:59:59", "pending"),
    (8, LARGE_BIGINT, "2026-12-01 23:59:59", "paid "),
    (LARGE_BIGINT, LARGE_BIGINT, "2027-01-02 08:00:00", "paid"),
    *(
        (100 + day, 5, f"2026-12-{day:02} 00:00:00", "delivered")
        for day in range(1, 13)
    ),
]

ORDER_ITEMS = [
    (1, 1, 1, 2, "10.00"),
    (2, 1, 1, 3, "9.99"),
    (3, 2, 404, 3, "2.50"),
    (4, 3, 2, 0, "5.00"),
    (5, 5, 3, -1, "80.00"),
    (6, 404, 4, 2_147_483_647, "99999999.99"),
    (7, 404, 4, 2_147_483_647, "99999999.99"),
    (8, -6, LARGE_BIGINT, 1, "-0.01"),
    (9, 8, 3, 4, "2.50"),
    (LARGE_BIGINT, LARGE_BIGINT, 1, 1, "10.00"),
    *(
        (1000 * product + day, 100 + day, product, 1, "1.00")
        for day in range(1, 13)
        for product in (1, 2, 3, 404)
    ),
]

PAYMENTS = [
    (1, 1, "card", "49.97", "successful", "2025-02-01 01:59:59.999999"),
    (2, 1, "card", "49.97", "successful", "2025-02-01 02:00:00"),
    (3, 1, "Card", "1.00", "refunded", None),
    (4, 3, "ussd", "0.00", "successful", "2025-03-09 02:30:00"),
    (5, 3, "ussd", "5.00", "successful", "2025-03-09 02:29:59.999999"),
    (6, 5, " naïve 🌸 ", "-3.00", "Successful", "2025-11-02 01:30:00"),
    (7, 404, "card", "99999999.99", "successful", "2025-01-01 00:00:00"),
    (-LARGE_BIGINT, 101, "", "4.00", "successful", None),
    (LARGE_BIGINT, LARGE_BIGINT, "card", "10.00", "failed", None),
]

MARKETING_SPEND = [
    (*row, "2030-01-01 00:00:00")
    for row in [
        *(
            ("A", "Always on", "Search", f"2026-09-{day}", f"{day}.01", 8, 1)
            for day in range(20, 26)
        ),
        ("A", "Renamed", "search ", "2026-10-04", "67.54", 5, None),
        ("A", "Renamed", "search ", "2026-10-05", "500.00", None, 2),
        ("a", "No counts", "Radio", "2026-10-01", "1.00", None, None),
        ("B", "Zeros", "", "2024-02-29", "-1.00", 8, 0),
        ("C", "Unseen", "Drone", "2026-11-01", "9999999999.99", 2_147_483_647, -4),
    ]
]

EXCHANGE_RATES = [
    (1, "USD", "NGN", "1500", "2025-03-09 02:30:00", "rates.example"),
    (9, "USD", "NGN", "0.000003", "2025-03-09 02:30:00", "manual"),
    (3, "USD", "NGN", "1500", "2025-03-09 02:30:00", "rates.example"),
    (4, "USD", "NGN", "0", "2025-03-12 00:00:00", "rates.example"),
    (5, "USD", "NGN", "1600", "2025-05-15 12:00:00.000001", "rates.example"),
    (-6, "usd", "NGN", "99999999.999999", "2025-04-01 23:59:59", ""),
    (7, "EUR", "NGN", "-2", "2027-01-05 00:00:00", "rates.example"),
]

VALID_LOAD = {
    "shop_customers": [
        '1,"Obi, ""Ace""\nAda",ada@mail.example,,"",2025-01-01',
        " +002 ,NULL,,\\, , 2024-02-29 ",
    ],
    "shop_products": [
        "1,Kettle,Home,1.25e1,0",
        "2,Pan,Home,-0.004,007",
        "3,Lid,Home,99999999.994,1",
    ],
    "shop_orders": [
        "1,1,2025-03-09 02:30:00.5,paid",
        '"2","2","2025-01-01 00:00:00","pending"',
    ],
    "shop_order_items": ["1,1,1,2,.5", "2,2,2,1,10.005"],
    "shop_payments": [
        "1,1,card,1.,successful,2025-03-09 03:00:00",
        "2,2,ussd,0,failed,",
    ],
}

INVALID_LOAD = {
    "shop_customers": [
        '01,"Obi, ""Ace""\nAda","ada@mail.example",,,2025-01-01',
        "2,Changed,same@mail.example,,,2024-02-29",
        "3,Twin,same@mail.example,,,2025-02-30",
        f"4,{'🌸' * 121},SAME@mail.example,{'x' * 80},,2025",
        '5,"never closed,,,,2025-01-01',
        '6,stray"quote,,,,2025-01-01',
        '7,"text"after,,,,2025-01-01',
        ',"",,,, ',
        "",
    ],
    "shop_products": [
        "1,Kettle,Home,12.50,0",
        "2,Pan,Home,-0.005,12.0",
        "3,Lid,Home,99999999.995,2147483648",
    ],
    "shop_orders": [
        "1,1,2025-03-09 02:30:00.500,paid",
        "2,2,2025-01-01 00:00:00,pending",
        "7,5,2025-01-01T00:00:00,Paid",
        "007,guest,2025-01-01 24:00:00,a status that is far too long",
        "8,1,2025-01-01 00:00:00.1234567,paid,",
    ],
    "shop_order_items": [
        "1,1,1,2,0.50",
        "2,2,1,1,1",
        "3,1,2,1,1",
        "4,8,9,0,nan",
        '5,1,1,1,"1,200"',
        "6,1,1,١,1_000",
    ],
    "shop_payments": [
        "1,1,card,1,successful,",
        "2,7,card,1,failed,",
        "3,9223372036854775808,cash,-1,successful ,soon",
    ],
    "courier_notes": ["not,a,core,table"],
}

EXPORT_RECORDS = make_export_rows(
    {
        "2026-12-30": {"Shop_Orders": ["only a stray file"]},
        "2027-01-01": VALID_LOAD,
        "2027-01-02": INVALID_LOAD,
        "2027-01-05": {"shop_orders": VALID_LOAD["shop_orders"]},
    }
)

_CORRECTIONS = make_sheet_body(
    ["A", "Always on", "Search", "2026-09-20", "20.01", "8", "1"],
    ["A", "Always on", "Search", " 2026-09-21 ", "2.1005e1", "", "0"],
    ["N", "", "", "2020-01-01", "-5"],
    ["N", "Second of the sheet", "", "2020-01-01", "6", "+1", "-1", "surplus"],
    ["N", "Invalid and later", "", "2020-01-01", "7", " "],
    ["N ", "x" * 151, "", "2020-01-01", "7"],
    ["N", "", "", "2020-01-02", "", "1"],
    ["N", "", "", "2020-01-03", "9999999999.995"],
    ["N", "", "", "2020-01-04", "1", "12.0"],
    ["N", "short"],
    [],
)

SHEET_RESPONSES = [
    (2, "log", "2026-12-02 00:00:00", _CORRECTIONS),
    (2, "log", "2026-12-02 00:00:00", _CORRECTIONS),
    (
        1,
        "log",
        "2026-12-02 00:00:00",
        make_sheet_body(["N", "Loses the tie", "", "2020-01-01", "1"]),
    ),
    (
        3,
        "log",
        "2026-12-01 00:00:00",
        make_sheet_body(["N", "Older", "", "2020-01-01", "1"]),
    ),
    *(
        (10 + index, "odd", "2026-12-03 00:00:00", body)
        for index, body in enumerate(
            [
                make_sheet_body(
                    ["R", "Both", "c", "2026-01-01", "1", "2", "3", ""],
                    ["R", "First only", "c", "2026-01-02", "1", "2", "3"],
                    header=[*SHEET_HEADER, "clicks"],
                ),
                make_sheet_body(
                    ["2026-01-01", "R", "1"],
                    header=["spend_date", "Campaign_ID", "amount_ngn "],
                ),
                make_sheet_body(),
                make_sheet_body(["lonely"], header=[]),
                make_sheet_body(["X", "Number cell", "c", "2026-01-01", 5]),
                make_sheet_body(["X", "Null cell", "c", "2026-01-01", "5", None]),
                make_sheet_body(None),
                make_sheet_body("not a row"),
                make_sheet_body() + " trailing",
                make_sheet_body(["X", "Cut off", "c", "2026-01-01", "5"])[:-1],
                make_sheet_body().replace('"', "'"),
                make_sheet_body().replace("values", "Values"),
                f"[{make_sheet_body()}]",
                '{"values": []}',
                "",
                None,
            ]
        )
    ),
]

RATE_RESPONSES = [
    (1, "USD", "2026-12-01 10:00:00", make_rate_body()),
    (1, "USD", "2026-12-01 10:00:00", make_rate_body()),
    (2, "USDT", "2026-12-01 10:00:00", make_rate_body()),
    (3, "€🌸x", "2026-11-01 09:30:00", make_rate_body(" -1.0000005 ", None)),
    *(
        (10 + index, "usd", "2026-12-02 10:00:00", body)
        for index, body in enumerate(
            [
                make_rate_body(0, ""),
                make_rate_body(1.5e3, "2026-12-01T09:01:15.25Z"),
                make_rate_body(1, "2026-12-01T09:01:15-05:30"),
                make_rate_body(1, "Sun, 01 Dec 2026 09:01:15 -0800"),
                make_rate_body(1, "Tue, 31 Nov 2026 09:01:15 +0000"),
                make_rate_body(1, "2026-12-01T09:01:15"),
                make_rate_body(1, " "),
                make_rate_body(99999999.9999995),
                make_rate_body("n/a"),
                make_rate_body(None),
                make_rate_body(True),
                make_rate_body(result="Success"),
                make_rate_body(result=None),
                make_rate_body(rates={"ngn": 1, "EUR": {"bid": 1}, "": 2}),
                make_rate_body(rates=[1]),
                make_rate_body(rates={}),
                '{"result": "success", "rates": {"NGN": 1, "EUR": 1e20, "NGN": 2}}',
                make_rate_body()[:-1],
                make_rate_body() + "}",
                "<html>Bad gateway</html>",
                "",
                None,
            ]
        )
    ),
]

EDGE_CASE_TABLES = {
    schemas.CUSTOMERS: CUSTOMERS,
    schemas.PRODUCTS: PRODUCTS,
    schemas.ORDERS: ORDERS,
    schemas.ORDER_ITEMS: ORDER_ITEMS,
    schemas.PAYMENTS: PAYMENTS,
    schemas.MARKETING_SPEND: MARKETING_SPEND,
    schemas.EXCHANGE_RATES: EXCHANGE_RATES,
    schemas.EXPORT_RECORDS: EXPORT_RECORDS,
    schemas.SHEET_RESPONSES: SHEET_RESPONSES,
    schemas.RATE_RESPONSES: RATE_RESPONSES,
}
