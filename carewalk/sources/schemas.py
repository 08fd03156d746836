"""Explicit schemas for all inputs. Schema inference is not used."""

DIRECTORY_WIDTH = 49
DIRECTORY_COLUMNS = [
    "npi_code",
    *(f"f{position}" for position in range(2, DIRECTORY_WIDTH + 1)),
]

# The directory fields used by the jobs, mapped to their 1-based position in a record.
DETAIL_FIELDS = {
    "npi_code": 1,
    "first_name": 7,
    "middle_name": 8,
    "last_name": 6,
    "org_name": 5,
    "doc_city": 31,
    "doc_state": 32,
    "taxonomy_code": 48,
}

TAXONOMY_COLUMNS = ["taxonomy_code", "provider_type", "classification", "specialty"]

TABLE_SCHEMAS = {
    "referrals": "user_id string, follower_id string, qty_referred int",
    "providers": ", ".join(f"{name} string" for name in DIRECTORY_COLUMNS),
    "taxonomy": ", ".join(f"{name} string" for name in TAXONOMY_COLUMNS),
    "saved_ranks": "user_id string, pagerank double, following_ids array<string>",
    "referral_lines": "line_id bigint, referred_at timestamp, received_at timestamp, line string",
    "provider_lines": "line_id bigint, issued_at timestamp, received_at timestamp, line string",
    "taxonomy_lines": "line_no bigint, line string",
}
