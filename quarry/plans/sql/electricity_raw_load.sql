-- Raw bill envelope: bill id text, '-', position in extract order; the record unchanged.
select coalesce(json_extract_string(record, '$.umis_bill_id'), 'None') || '-' ||
           (row_number() over (order by page_no, pos) - 1)::varchar as id,
       record as data,
       timestamp '2026-01-10 00:00:00' as loaded_at
from bill_pages
