"""Double billing reads and moves the invoices once."""

from haulmark.operators.double_billing import double_billed_hauls


def _invoices(spark):
    return spark.sql("""
        select concat('I', id) as invoice_id, id % 2 as broker_id, id as carrier_id, cast(100 as decimal(18,2)) as invoice_amount,
               date'2025-01-01' as invoice_date, date'2025-01-02' as factored_date, date'2025-01-09' as payment_received_date,
               'Waco' as origin_city, 'El Paso' as destination_city, 10 as miles, 'Van' as equipment_type
        from range(6)""")


def test_invoices_are_read_once_for_double_billing(spark, tmp_path):
    _invoices(spark).write.parquet(f"{tmp_path}/invoices")
    found = double_billed_hauls(spark.read.parquet(f"{tmp_path}/invoices"))
    assert [r.matching_invoices for r in found.collect()] == [2] * 6
    assert not found.inputFiles()
