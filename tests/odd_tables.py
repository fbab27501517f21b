"""Small synthetic input tables with nulls, duplicates, ties and malformed lines."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.definitions import random_text

# Synthetic test strings that are intentionally malformed or hard to parse.
EDGE_CASE_TITLES = [
    *(
        "",
        "   ",
        " w1",
        "w1  w2",
        "w1 w2  ",
        "w1\tw2",
        "w1\u00a0w2",
        "W1, w2!",
        'a "w3"',
    ),
    *(
        "caf\u00e9 w5",
        "cafe\u0301 w5",
        "CAF\u00c9",
        "\U0001f98a w7",
        "\ufb01 w7",
        "w8\nw9 w1",
    ),
]
EDGE_CASE_TAGS = [
    "",
    ",,,",
    "w1,,w2",
    "w1, w2,",
    "w3,w3",
    "W1",
    'say "w1",w2',
    " w4 ",
    "w1,\nw2",
]
EDGE_CASE_CATALOG_LINES = [
    *(
        "",
        ",",
        ",,,,,",
        "007",
        "008,",
        "009,,Di,1,P,u",
        ",w1 w2,Di,1,P,u",
        "1,2,3,4,5,6,7",
    ),
    '010,"w1, w2",Bo,1999,"P, Ltd.",u',
    '011,"w1 ""w2""",Cy,20000,P,u',
    '012,"w1 w2,Cy,2001,P,u',
    '013,w1 "w2",Cy,2001,P,u',
    '014,"w1"x,Cy,2001,P,u',
    '015,"",Cy, 12,P,u',
    '016,w1\\ w3,"""",\u0661\u0662,,',
]
EDGE_CASE_ORDER_LINES = [
    *("", "1,c1,2", "1,c1,2,1,2.5,,2024-01-01 10:00:00,extra", '1,"c1,2,1,2.5,,'),
    *(
        "2,c1,2,2.0,-3,,",
        "3,c1,2,2.5,3,,",
        "4,,2,1,3,,",
        "5,c1,,1,3,,",
        ',c1,007,,,"a,b",',
    ),
    *(
        '6,c1,2,1,"3,5",,',
        "7,c1,2,two,3,,",
        "8,c1,2,1,3.,,",
        "9,c1, 2,1,3,,",
        "-1,c1,2,1,3,,",
    ),
    "1234567890123456789,c1,2,1,3,,",
    "10,c1,2,1,3,,2023-02-29 10:00:00",
    "11,c1,2,1,3,,2024-02-29 23:59:59",
    "12,c1,2,1,3,,2024-01-01 24:00:00",
    "13,c1,2,1,3,,2024-01-01T10:00:00",
    "14,c1,2,1,3,,2024-1-1 10:00:00",
]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(7)
    books = _generate_books(rng)
    offers = _generate_offers(rng)
    return {
        "books": _add_nulls_and_duplicates(rng, books),
        "book_changes": _add_duplicates(rng, _generate_changes(rng, books)),
        "book_requests": _add_duplicates(rng, _generate_requests(rng, books)),
        "book_ratings": _add_nulls_and_duplicates(rng, _generate_ratings(rng, books)),
        "candidates": _add_nulls_and_duplicates(rng, offers),
        "delivery_orders": _add_nulls_and_duplicates(
            rng, _generate_orders(rng, offers), keep="received_at"
        ),
        "catalog_lines": _generate_catalog_lines(rng),
        "order_csv_lines": _generate_order_lines(),
        "documents": _generate_documents(rng),
        "book_subjects": _add_nulls_and_duplicates(rng, _generate_subjects(rng, books)),
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _add_nulls_and_duplicates(
    rng: random.Random, rows: list[dict], keep: str = ""
) -> list[dict]:
    rows_with_nulls = [
        {k: v for k, v in row.items() if k == keep or rng.random() > 0.03}
        for row in rows
    ]
    return _add_duplicates(rng, rows_with_nulls)


def _random_date(rng: random.Random) -> datetime:
    return datetime(2024, 1, 1) + timedelta(days=rng.randrange(0, 366, 7))


def _generate_books(rng: random.Random) -> list[dict]:
    titles = [
        "w30 w31 w40",
        *(random_text(rng, 6) for _ in range(90)),
        *EDGE_CASE_TITLES,
    ]
    titles += ["w2 w9 w20"] * 25 + [random_text(rng, 400), "alone"]
    isbns = [f"{n:04d}" for n in range(len(titles) - 2)] + ["009x", "009X"]
    isbns[10:14] = ["0010"] * 4
    return [
        {
            "isbn": isbn,
            "title": title,
            "author": rng.choice(["Ann", "ANN", " Ann", *(f"a{n}" for n in range(20))]),
            "publication_year": rng.choice([0, 1999, 2030]),
            "publisher": rng.choice(["P", "P", "Q", "R"]),
        }
        for isbn, title in zip(isbns, titles, strict=True)
    ]


def _generate_changes(rng: random.Random, books: list[dict]) -> list[dict]:
    isbns = [book["isbn"] for book in books[::4]] + [f"new{n}" for n in range(12)]
    changes = []
    for change_id in range(80):
        is_deleted = rng.random() < 0.2
        book_fields = {} if is_deleted or rng.random() < 0.1 else rng.choice(books)
        change = {
            "change_id": change_id,
            "isbn": rng.choice(isbns),
            "is_deleted": is_deleted,
        }
        changes.append({**book_fields, **change, "changed_at": _random_date(rng)})
    return changes


def _generate_requests(rng: random.Random, books: list[dict]) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "isbn": rng.choice(
                [None, "unknown", "0001", *[rng.choice(books)["isbn"]] * 4]
            ),
            "search_text": rng.choice([None, "w1 unheard", rng.choice(books)["title"]]),
            "requested_at": _random_date(rng),
        }
        for request_id in range(60)
    ] + [
        {"request_id": 100 + n, "search_text": text, "requested_at": _random_date(rng)}
        for n, text in enumerate(EDGE_CASE_TITLES)
    ]


def _generate_ratings(rng: random.Random, books: list[dict]) -> list[dict]:
    return [
        {
            "reader_id": rng.choice([1, rng.randrange(30), rng.randrange(30)]),
            "isbn": rng.choice([*books, {"isbn": "unknown"}])["isbn"],
            "rating": rng.choice([0, 0, 0, -1, 11, 1, 4, 7, 8, 9, 10]),
        }
        for _ in range(400)
    ]


def _generate_subjects(rng: random.Random, books: list[dict]) -> list[dict]:
    return [
        {
            "isbn": book["isbn"],
            "subject": rng.choice(["Art", "art", "Law", "Sea", "1", ""]),
        }
        for book in rng.choices([*books, {"isbn": "unknown"}], k=150)
    ]


def _generate_offers(rng: random.Random) -> list[dict]:
    tags = [random_text(rng, 5, ",", terms=25) for _ in range(20)]
    tags += [*EDGE_CASE_TAGS, None, None, *["w2,w5"] * 13]
    offers = []
    for _ in range(1200):
        vendor_id = rng.randrange(len(tags))
        offers.append(
            {
                "customer_id": rng.choice(
                    ["guest", *(f"c{n}" for n in range(14)), "guest"]
                ),
                "location_number": rng.randrange(2),
                "id": vendor_id,
                "vendor_category": f"kind{vendor_id % 3}",
                "vendor_rating": rng.choice([4.0, 4.5, float("nan")]),
                "vendor_tag_name": tags[vendor_id]
                and rng.choice([*[tags[vendor_id]] * 19, "z"]),
            }
        )
    return offers


def _generate_orders(rng: random.Random, offers: list[dict]) -> list[dict]:
    eligible_offers = [
        offer for offer in offers if offer["customer_id"] not in ("c0", "c1")
    ]
    return [
        {
            "order_id": rng.randrange(200),
            "customer_id": rng.choice([*[offer["customer_id"]] * 19, "stranger"]),
            "vendor_id": rng.choice([*[offer["id"]] * 9, rng.randrange(50)]),
            "location_number": offer["location_number"],
            "created_at": _random_date(rng),
            "received_at": _random_date(rng),
        }
        for offer in rng.choices(eligible_offers, k=220)
    ]


def _to_line_rows(lines_by_file: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for file_name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines)
    ]


def _generate_catalog_lines(rng: random.Random) -> list[dict]:
    header = "ISBN,Book-Title,Book-Author,Year,Publisher,Image-URL"
    valid_lines = [
        f"{n % 35:04d},{random_text(rng, 6, terms=15)},Ann,1999,P,u" for n in range(40)
    ]
    return _to_line_rows(
        {
            "a.csv": [header, *valid_lines],
            "a": [header, *EDGE_CASE_CATALOG_LINES[::-1]],
            "b.csv": [header],
        }
    )


def _generate_order_lines() -> list[dict]:
    header = (
        "order_id,customer_id,vendor_id,item_count,grand_total,promo_code,created_at"
    )
    valid_lines = [
        f"{2**31 - 2 + n},c{n},{n},{n},{n}.5,,2024-03-0{n} 22:11:34"
        for n in range(1, 6)
    ]
    return _to_line_rows(
        {
            "clean.csv": [header, *valid_lines, valid_lines[0]],
            "odd.csv": [header, *EDGE_CASE_ORDER_LINES],
            "broken_header.csv": ['"order_id,x', *valid_lines],
            "narrow.csv": ['a,"b"', f"-2147483648,{10**30}"],
        }
    )


def _generate_documents(rng: random.Random) -> list[dict]:
    texts = [random_text(rng, 300, terms=500) for _ in range(30)]
    texts += [texts[0], texts[1] + " w7", None, *EDGE_CASE_TITLES]
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts, 2)]
