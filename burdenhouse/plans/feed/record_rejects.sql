-- uses: checked_records
SELECT record_id, batch_id, reasons FROM checked_records WHERE NOT valid
