"""Payment records hold few invoices at a time."""

from haulmark.operators.payment_history import payment_record_at_funding
from tests.test_double_billing import _invoices


def test_payment_records_look_for_copies_after_invoices_met_by_id(spark, capsys):
    record = payment_record_at_funding(_invoices(spark))
    assert record.count() == 6
    record.explain()
    assert "REPARTITION_BY_COL" in capsys.readouterr().out
