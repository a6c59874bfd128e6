"""Column-level cleansing and conforming rules."""

from strata.functions.cleanse import (
    COUNTRY_SYNONYMS,
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    UNKNOWN,
    category_id,
    code_of,
    decode_codes,
    differs_from_trimmed,
    expected_amount,
    fill_default,
    fold_key,
    has_leading_space,
    int_date_text_ok,
    int_divide,
    null_after,
    parse_int_date,
    prefer_source,
    product_number,
    repair_amount,
    repair_price,
    seconds_between,
    standardize_country,
    strip_prefix,
    strip_separators,
    trim_spaces,
)

__all__ = [
    "COUNTRY_SYNONYMS",
    "CRM_GENDER",
    "ERP_GENDER",
    "MARITAL_STATUS",
    "PRODUCT_LINE",
    "UNKNOWN",
    "category_id",
    "code_of",
    "decode_codes",
    "differs_from_trimmed",
    "expected_amount",
    "fill_default",
    "fold_key",
    "has_leading_space",
    "int_date_text_ok",
    "int_divide",
    "null_after",
    "parse_int_date",
    "prefer_source",
    "product_number",
    "repair_amount",
    "repair_price",
    "seconds_between",
    "standardize_country",
    "strip_prefix",
    "strip_separators",
    "trim_spaces",
]
