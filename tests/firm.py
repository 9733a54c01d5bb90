"""Sample data for a fictional firm, small enough to verify results by hand.

On the last day, scheme 1 has a NAV of 12, scheme 2 has no NAV record, and scheme 3 has a null NAV.
Client 1 has a gain, client 3 has a loss, client 2 has fully redeemed, and client 4 holds only
scheme 3. Folio 8 belongs to a client who fails validation, and folio 9 to an unknown client.
"""

from tests.samples import investor, make_purchase, redemption, scheme

FIRST, LAST = "2026-01-05", "2026-01-06"

SAMPLE_FIRM = {
    "advisors": [(1, "Meera"), (2, "Meera"), (3, "D'Silva"), (4, None)],
    "investors": [
        investor(1, "Asha <b>Rao</b>", advisor_id=1),
        investor(2, "", advisor_id=1),
        investor(3, "Émile Rao", advisor_id=2),
        investor(4, None, advisor_id=3),
        investor(8, "Dropped", pan="invalid"),
    ],
    "schemes": [
        scheme(1),
        scheme(2, 'Elm: "A/B"'),
        scheme(3, "Ash Fund", 2, "Ash House"),
    ],
    "nav_history": [(1, FIRST, 10), (1, LAST, 12), (2, FIRST, 10), (3, LAST, None)],
    "folios": [(folio, folio) for folio in (1, 2, 3, 4, 8, 9)],
    "purchases": [
        make_purchase(1, 1, 1, FIRST, units=6, amount=60),
        make_purchase(2, 1, 2, FIRST),
        make_purchase(3, 2, 1, FIRST),
        make_purchase(4, 3, 1, LAST, units=2, amount=30),
        make_purchase(5, 4, 3, LAST),
        make_purchase(6, 8, 1, FIRST),
        make_purchase(7, 9, 1, FIRST),
    ],
    "sip_registrations": [
        (1, 1, 1, 40, FIRST, "MONTHLY", "ACTIVE"),
        (2, 1, 1, 40, FIRST, "MONTHLY", "active"),
    ],
    "sip_installments": [(1, 1, FIRST, 40, 4, 10)],
    "redemptions": [redemption(1, 2, 1, LAST, amount=15), redemption(2, 1, 2, None)],
    "brokerage": [
        (1, 1, 1, 1, FIRST, 3),
        (2, 2, 3, 1, "2026-02-01", None),
        (3, 3, 99, 1, "2020-01-01", 1),
    ],
    "trail_commissions": [(1, 2, 1, "2026-01-01", 7)],
}
