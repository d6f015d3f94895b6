"""Column expressions for account fields, installments and category labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    lit,
    lower,
    substring_index,
    try_element_at,
    when,
)

from tallyloom.functions.text import first_word, null_if_empty, strip, title_case

# Mapping from the extractor's document types to the ledger's.
CREDIT_CARD = "cartão de crédito"
DOC_TYPE_NAMES = {
    "bank statement": "conta corrente",
    "credit card statement": CREDIT_CARD,
}

# Report labels for a missing category or subcategory, and the extractor's placeholder category.
UNKNOWN_CATEGORY = "Desconhecido"
OTHER_SUBCATEGORY = "Outros"
PLACEHOLDER_CATEGORY = "outros"


def clean_bank(bank: Column) -> Column:
    return title_case(strip(bank))


def clean_owner(owner: Column) -> Column:
    """Return the account holder's first name in title case; the rest of the name is not stored."""
    return title_case(first_word(owner))


def clean_doc_type(doc_type: Column) -> Column:
    """Map known document types to ledger names, ignoring case. Other values are only stripped."""
    doc_type_map = create_map(
        *[lit(name) for pair in DOC_TYPE_NAMES.items() for name in pair]
    )
    stripped = strip(doc_type)
    return coalesce(try_element_at(doc_type_map, lower(stripped)), stripped)


def parse_installment(installment: Column) -> tuple[Column, Column]:
    """Parse an exact ``n/m`` (up to three digits each) into ``(n, m)``, or nulls if malformed."""
    valid_installment = when(
        installment.rlike(r"\A[0-9]{1,3}/[0-9]{1,3}\z"), installment
    )
    return (
        substring_index(valid_installment, "/", 1).cast("int"),
        substring_index(valid_installment, "/", -1).cast("int"),
    )


def category_name(category: Column) -> Column:
    return coalesce(null_if_empty(category), lit(UNKNOWN_CATEGORY))


def taxonomy_label(category: Column, subcategory: Column) -> Column:
    """Build a ``Category | Subcategory`` label, using defaults for null or empty values."""
    subcategory_name = coalesce(null_if_empty(subcategory), lit(OTHER_SUBCATEGORY))
    return concat(category_name(category), lit(" | "), subcategory_name)


def is_uncategorised(category: Column) -> Column:
    return category.isNull() | lower(category).isin("", PLACEHOLDER_CATEGORY)
