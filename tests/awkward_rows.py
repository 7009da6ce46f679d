"""Synthetic edge-case and deliberately malformed rows to append to the sample tables."""

from datetime import date, timedelta

from tests.building import (
    INFINITY,
    NAN,
    at,
    make_stock_change,
    event,
    line,
    message,
    order,
)

_LAST_DAY = date(2024, 12, 9)


def _make_sales(
    stock_code: str, quantities: list[int], days_apart: int = 1
) -> list[dict]:
    return [
        line(
            invoice_no=f"{stock_code}-{index}",
            stock_code=stock_code,
            quantity=quantity,
            invoice_date=f"{_LAST_DAY - timedelta(days=index * days_apart)} 10:00:00",
        )
        for index, quantity in enumerate(quantities)
    ]


_LINES = [
    dict.fromkeys(line()),
    dict.fromkeys(line()),
    *(
        line(unit_price=price)
        for price in (NAN, NAN, INFINITY, -INFINITY, 0.0, 10000.0, 10000.01)
    ),
    *(line(quantity=quantity) for quantity in (0, 10000, 10001, 2**31 - 1, -(2**31))),
    *(
        line(stock_code=code)
        for code in (" A ", "a", "\tA", "it's", "${code}", "商品", "😀")
    ),
    *(line(customer_id=customer) for customer in ("O'Neil\\", "${env:HOME}", " ")),
    line(description=' two\nlines, "quoted" ', country="Côte d'Ivoire"),
    line(invoice_no=None, customer_id="NO INVOICE"),
    line(invoice_date=None, customer_id="NO DATE"),
    *(
        line(invoice_date=timestamp)
        for timestamp in (
            "2024-02-29 23:59:59",
            "2023-02-29 10:00:00",
            "2024-03-10 02:30:00",
            "2/29/2024 0:05",
            "13/1/2024 10:00",
            "2024-05-01",
            " 2024-05-01 10:00:00",
            "2024-05-01T10:00:00",
        )
    ),
    *_make_sales("STEADY", [7] * 12),
    *_make_sales("MONDAYS", [3, 9, 4, 1, 8, 2, 6, 5, 7, 3], days_apart=7),
    *_make_sales("FADING", [1, 1, 2, 5, 9, 20, 35, 60, 90, 140], days_apart=3),
    *_make_sales("TOO SHORT", [5] * 9),
]

_EVENTS = [
    *(event(1, total_amount=amount) for amount in (NAN, NAN, INFINITY, None, -3.5)),
    *(event(2, unit_price=price) for price in (NAN, -INFINITY, None, -1.0, 0.0)),
    event(
        5,
        stock_code=None,
        description=None,
        customer_id=None,
        country=None,
        quantity=None,
    ),
    event(10, stock_code="A||B", description="C"),
    event(10, stock_code="A", description="B||C"),
    event(30, stock_code="EVEN", quantity=4),
    event(31, stock_code="EVEN", quantity=-4),
    event(60, stock_code="HUGE", quantity=2**31 - 1),
    event(60, stock_code="HUGE", quantity=2**31 - 1),
    event(0, event_time=None),
    event(0, event_time=at(-10 * 24 * 60)),
]

_MESSAGES = [
    *map(
        message,
        (None, "", "null", "42", "[]", "{}", '{"Quantity": 3', "{'Quantity': 3}"),
    ),
    message('[{"Quantity": 3}]'),
    message('{"Quantity": 3} trailing'),
    *(order(0, Quantity=quantity) for quantity in ("three", 2.5, 2**31, None)),
    order(1, InvoiceNo=536365, Extra={"nested": [1]}, UnitPrice=3),
    order(2, Country=None, Description='say "hi" \\ 商品'),
    *(
        order(3, EventTime=timestamp)
        for timestamp in (
            "2024-12-10T17:33:00.123456+05:30",
            "2024-12-10T12:03:00",
            "noon",
            None,
        )
    ),
]

_EXPORT_LINES = [
    b"a first line that is no header",
    b'1,A,"CUP, ""LARGE""",2,1/2/2024 9:05,1.5e1,17850.0,R\xe9union',
    b'1,A,5" POT,,2024-02-30 10:00:00,,,',
    b"",
    b",,,,,,,",
    b'1,A,"OPEN,2,1/2/2024 9:05,1.5,7,UK',
    b"1,A,CUP, 2,1/2/2024 9:05,1.5,7,UK",
    b"1,A,CUP,2147483648,1/2/2024 9:05,1.5,7,UK",
    b"1,A,CUP,2,1/2/2024 9:05,NaN,7,UK",
    b"1,A,CUP,2,1/2/2024 9:05,1.5,7,UK,",
]

EDGE_CASE_ROWS = {
    "invoice_lines": _LINES,
    "purchase_events": _EVENTS,
    "topic_messages": _MESSAGES,
    "invoice_exports": [
        {"file_name": "awkward.csv", "line_no": line_no, "raw_line": raw_line}
        for line_no, raw_line in enumerate(_EXPORT_LINES, start=1)
    ],
    "product_names": [
        {"stock_code": None, "description": "NO CODE"},
        {"stock_code": " A "},
    ],
    "stock_levels": [
        {"stock_code": "A", "current_stock": 10},
        {"stock_code": "EVEN", "current_stock": 5},
        {"stock_code": "HUGE", "current_stock": 2**31 - 1},
        {"stock_code": "STEADY", "current_stock": -2},
    ],
    "stock_changes": [
        make_stock_change(3, "update", "A", shelf="lost with the row"),
        make_stock_change(2, "delete", "A"),
        make_stock_change(1, "index", "NEW"),
        make_stock_change(1, "update", "NEW", current_stock=4),
        make_stock_change(1, "INDEX", "EVEN", current_stock=0),
        make_stock_change(1, "index", None, current_stock=1),
    ],
    "holiday_calendar": [
        {"holiday_date": date(2024, 12, 2), "holiday_name": name}
        for name in ("Fair", "Feast")
    ],
}
