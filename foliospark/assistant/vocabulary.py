"""Keywords and patterns for question routing, matched anywhere in the lowercased text.

Patterns are unanchored regular expressions, so "|" separates alternatives and "top" also matches
"stop". Rules are evaluated in order and the first match wins. All patterns in a rule must match,
and a leading "!" negates a pattern.
"""

REPORT_REQUEST_PATTERN = (
    r"(generate|create)\s+(a\s+)?report|report\s+for|(investment|summary)\s+report"
)

CLIENT_ID_PATTERN = r"client\s*(?:id\s*)?(\d+)"
TOP_N_PATTERN = r"top\s*(\d+)"
THRESHOLD_PATTERN = r"(more than|greater than|above|below|less than)\s*(\d+)"
LOWER_BOUND_KEYWORDS = ("more than", "greater than", "above")
ASCENDING_PATTERN = "lowest|worst|least|bottom|smallest|minimum"
DEFAULT_TOP_N = 10

# Captures a comparison's mart and two names, case-insensitively on the original text. Names match
# lazily within one line. To avoid backtracking over whitespace runs, a name must end in a
# non-whitespace character, and a later "and" is tried only at the start or end of a line.
_NAME = r".(?:.*?\S)??"
_AND = "(?:and|vs)"
_BLANK = r"[^\S\n]"
COMPARISON_PATTERN = (
    rf"(?id)compare\s++(amc|advisor|scheme)s?(?:\s++|(?>\s+(?={_BLANK}\s)))"
    rf"((?>{_NAME}(?=\s++{_AND}\s))|{_NAME}(?={_BLANK}*+(?:{_AND}{_BLANK}*+)?\n))"
    rf"\s++{_AND}(?>\s+(?=.))(.(?:.*?[^\s.?!])??)[\s.?!]*+\z"
)

# A question is analytical if it matches any of these pattern groups.
ANALYTICAL_PATTERNS = (
    [
        "top|highest|lowest|best|worst|most|least|total|sum|average|avg|count|how many|rank|bottom"
        "|success|profit|performance|ratio|compare|comparison|which|who|what|list|show|find|get"
    ],
    [r"\d", "aum|revenue|gain|loss"],
    [CLIENT_ID_PATTERN],
)

MART_RULES = (
    ("amc", ["amc|asset management|fund house"]),
    ("advisor", ["advisor|adviser|agent|broker"]),
    ("sip", ["sip|installment"]),
    ("redemption", ["redemption|redeemed|withdrawal"]),
    ("revenue", ["revenue|commission|trail"]),
    ("scheme", ["scheme|fund|nav"]),
    ("executive", ["company|overall|executive|summary|business"]),
    ("client", ["client|customer|portfolio|holding"]),
)

# Rules that select the metric column for each mart. The last rule is the default.
METRIC_RULES = {
    "advisor": (
        ("average_client_aum", ["average client aum|average aum"]),
        ("total_aum", ["aum"]),
        ("total_revenue", ["revenue"]),
        ("total_commission", ["commission"]),
        ("total_clients", ["clients"]),
        ("active_sip_count", ["sip"]),
        ("total_aum", []),
    ),
    "client": (
        ("total_units", ["unit"]),
        ("current_value", ["value"]),
        ("total_investment", ["investment"]),
        ("gain_percent", ["gain"]),
        ("gain_loss", ["loss|profit"]),
        ("gain_percent", ["success"]),
        ("current_value", []),
    ),
    "scheme": (
        ("latest_nav", ["nav"]),
        ("units_held", ["unit"]),
        ("average_return", ["return"]),
        ("total_aum", ["aum"]),
        ("investor_count", ["investor"]),
        ("average_return", []),
    ),
    "revenue": (
        ("trail_commission", ["trail"]),
        ("total_revenue", []),
    ),
    "sip": (
        ("total_units", ["unit"]),
        ("total_sip_amount", ["amount|inflow|investment"]),
        ("installment_count", ["installment"]),
        ("current_value", ["value"]),
        ("latest_nav", ["nav"]),
        ("total_sip_amount", []),
    ),
    "redemption": (
        ("redeemed_units", ["unit"]),
        ("redeemed_amount", ["amount"]),
        ("redemption_count", ["count"]),
        ("redeemed_amount", []),
    ),
    "amc": (
        ("total_aum", ["aum|assets"]),
        ("average_return", ["return"]),
        ("investor_count", ["investor"]),
        ("scheme_count", ["scheme"]),
        ("total_aum", []),
    ),
}

# Rules that select the branch (query type) of an analytical question.
BRANCH_RULES = (
    ("client", [CLIENT_ID_PATTERN, "!top|compare"]),
    ("best_client_advisor", ["advisor", "highest", "gain|profit", "client|portfolio"]),
    ("top_revenue_advisor", ["advisor", "highest", "revenue", "clients|manage"]),
    ("compare", ["compare|comparison"]),
    (
        "executive",
        ["executive summary|management report|overall business|business health"],
    ),
    ("count", ["how many|count"]),
    ("scheme_threshold", [THRESHOLD_PATTERN, "client", "scheme", "active|schemes"]),
    ("gain_threshold", [THRESHOLD_PATTERN, "gain"]),
    ("advisor_ranking", ["advisor|adviser", "success|profit|ratio|performance|gain"]),
    ("declined", []),
    ("total", ["total|sum", "!top"]),
    ("average", ["average|avg", "!highest|lowest|best|worst|top|most|least"]),
    ("ranked", []),
)

# Branches restricted to specific marts; None means the question matched no mart.
BRANCH_MARTS = {
    "count": ("advisor", "client", "scheme", "sip", "amc"),
    "declined": (None, "executive"),
}

# Rules that select the field to return for a single-client lookup.
CLIENT_FIELD_RULES = (
    ("details", ["summar|including|full detail|everything about"]),
    ("total_units", ["unit"]),
    ("current_value", ["current", "value"]),
    ("total_investment", ["investment|invested"]),
    ("gain_loss", ["gain|loss|profit"]),
    ("advisor_name", ["advisor"]),
    ("active_scheme_count", ["scheme count"]),
    ("active_scheme_count", ["scheme", "how many"]),
    ("details", []),
)

# Rules that select the metric for ranking advisors.
ADVISOR_RANKING_RULES = (
    ("total_profit", ["profit|gain"]),
    ("success_ratio", ["success|ratio"]),
    ("total_clients", []),
)
