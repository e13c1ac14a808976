import pytest
from tillworks.models import tables as t
from tillworks.plans import queries
from tillworks.plans.lineage import MODELS, select


def test_tables_are_selected_by_name_layer_and_lineage():
    assert select() == list(MODELS)
    assert select("facts", "dim_dates") == [t.DATES, t.LINE_FACT, t.PURCHASE_FACT]
    assert select("fact_purchases+") == [
        t.PURCHASE_FACT,
        t.CUSTOMER_SUMMARY,
        t.CUSTOMER_MONTHS,
        t.CUSTOMER_HISTORY,
    ]
    assert select("+dim_customers") == [t.STAGED_LINES, t.CUSTOMERS]
    with pytest.raises(ValueError, match="nothing"):
        select("nothing")
