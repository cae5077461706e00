"""The card parser on pages built by the test (markup made up for the test)."""

from __future__ import annotations

import datetime

import pandas as pd

from estatelens.functions.html_cards import page_cards, parse, text_of
from estatelens.operators import extract as X

SNIPPET = """
<div class="listing-card">
  <a href="/sale/77/photo-3"><h3>Sea <b>view</b> &amp; garden</h3></a><br>
  <span class="location">Marina, , West Bay, Alpha</span>
  <span data-testid="card-price">2,750,000 EGP</span>
  <span class="area">95 m²</span> <span class="bedrooms">٣</span>
  <script>var x = "<h2>not a title</h2>";</script><!-- a comment -->
</div>
<div class="search-listing-card"><h2>No link</h2></div>
<a class="listing-card" href="/sale/78"><h2>The card is the link</h2></a>
"""


def test_three_cards_and_fields():
    cards = list(page_cards(SNIPPET))
    assert [c[0] for c in cards] == [0, 1, 2]
    first = cards[0][2]
    assert first["href"] == "/sale/77/photo-3"
    assert first["title"] == "Sea view & garden"
    assert first["location_text"] == "Marina, , West Bay, Alpha"
    assert first["price_text"] == "2,750,000 EGP"
    assert first["area_text"] == "95 m²"
    assert first["bedrooms_text"] == "٣"
    assert first["type_text"] is None and first["bathrooms_text"] is None
    assert cards[1][2]["href"] is None
    assert cards[2][2]["href"] is None  # the card is itself the link


def test_card_html_keeps_text():
    for _, card_html, fields in page_cards(SNIPPET):
        again = list(page_cards(card_html))
        assert again and again[0][2] == fields


def test_wrapper_card_repeats_first_card():
    cards = list(page_cards('<div data-testid="listing-grid">' + SNIPPET + "</div>"))
    assert len(cards) == 4
    assert cards[0][2] == cards[1][2]


def test_text_skips_scripts_styles_comments():
    root = parse("<p> a <style>x{}</style><!--c--> b &lt;c&gt; <script>s</script></p>")
    assert text_of(root) == "a b <c>"


def page_rows(spark, pages):
    return spark.createDataFrame(
        [
            (start, page, f"/s?p={page}", html, datetime.datetime(2025, 3, 1, 10, 0))
            for start, page, html in pages
        ],
        "start_idx long, page_number int, page_url string, html string, fetched_at timestamp",
    )


def test_extract_listing_row(spark):
    pages = page_rows(spark, [(0, 1, SNIPPET)])
    rows = X.extract_listings(pages, X.cards(pages)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.listing_id, r.title, r.city, r.district, r.property_type) == (
        "aq-77", "Sea view & garden", "Alpha", "Marina", "Unknown"
    )
    assert (r.price_egp, r.area_sqm, r.bedrooms, r.bathrooms) == (2750000.0, 95.0, 3.0, None)
    assert r.listing_date == datetime.date(2025, 3, 1)
    assert r.source_url == "/sale/77/photo-3"


def test_stop_at_first_empty_page(spark):
    def valid(n):
        return "".join(
            f'<div class="listing-card"><a href="/l/{i}"><h2>T{i}</h2></a></div>' for i in range(n)
        )

    pages = page_rows(
        spark,
        [(0, 1, valid(2)), (0, 2, valid(1)), (0, 3, valid(0)), (0, 4, valid(3)),
         (1, 1, valid(0)), (1, 2, valid(2)),
         (2, 1, valid(1)), (2, 3, valid(1)),
         (2, 3, valid(1))],  # a repeated page is a copy
    )
    kept = X.kept_pages(pages, X.cards(pages)).collect()
    assert sorted((r.start_idx, r.page_number, r.valid_cards) for r in kept) == [
        (0, 1, 2), (0, 2, 1), (2, 1, 1)
    ]
    yields = {r.start_idx: tuple(r)[1:] for r in X.card_extraction_yield(pages, X.cards(pages)).collect()}
    assert yields[0] == (4, 2, 6, 3)
    assert yields[1] == (2, 0, 2, 0)
    assert yields[2] == (2, 1, 2, 1)


def test_cards_are_passed_on_after_a_few_pages():
    n = 3 * X.PAGES_AT_ONCE
    columns = {"start_idx": range(n), "page_number": [1] * n, "fetched_at": [None] * n, "html": [SNIPPET] * n}
    batches = [b.to_dict("records") for b in X._card_parser(True)(iter([pd.DataFrame(columns)]))]
    assert [len(b) for b in batches] == [3 * X.PAGES_AT_ONCE] * 3
    cards = [(c["start_idx"], c["card_idx"]) for b in batches for c in b]
    assert cards == [(page, card) for page in range(n) for card in range(3)]


def test_the_parser_gets_pages_in_batches_of_bounded_size(spark, monkeypatch):
    columns = [f.name for f in X.CARD_SCHEMA.fields]

    def sizes(batches):
        for number, batch in enumerate(batches):
            row = dict.fromkeys(columns) | {"start_idx": len(batch), "page_number": 1, "card_idx": number}
            yield pd.DataFrame([row], columns=columns)

    monkeypatch.setattr(X, "_card_parser", lambda with_html: sizes)
    many = spark.range(0, 2400, 1, 8).selectExpr(
        "id AS start_idx", "1 AS page_number", "timestamp'2025-03-01' AS fetched_at", "repeat('x', 100000) AS html"
    )
    # 300 pages of 100 kB in each partition: 30 MB
    assert X.cards(many).agg({"start_idx": "max"}).first()[0] < 60
