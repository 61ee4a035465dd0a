-- Fields present with text that lenient typing turned into null.
select page_no, pos, 'tds' as field, v as raw_value from (select page_no, pos, json_extract_string(record, '$.tds') as v from bill_pages) where v is not null and v <> '' and not coalesce((regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') and try_cast(round(try_cast(v as double)) as integer) is not null), false)
union all
select page_no, pos, 'edp' as field, v as raw_value from (select page_no, pos, json_extract_string(record, '$.edp') as v from bill_pages) where v is not null and v <> '' and not coalesce((regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') and try_cast(round(try_cast(v as double)) as integer) is not null), false)
union all
select page_no, pos, 'umis_bill_id' as field, v as raw_value from (select page_no, pos, json_extract_string(record, '$.umis_bill_id') as v from bill_pages) where v is not null and v <> '' and not coalesce((regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') and try_cast(round(try_cast(v as double)) as bigint) is not null), false)
union all
select page_no, pos, 'days' as field, v as raw_value from (select page_no, pos, json_extract_string(record, '$.days') as v from bill_pages) where v is not null and v <> '' and not coalesce((regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') and try_cast(round(try_cast(v as double)) as integer) is not null), false)
union all
select page_no, pos, 'service_start_date' as field, v as raw_value from (select page_no, pos, json_extract_string(record, '$.service_start_date') as v from bill_pages) where v is not null and v <> '' and not coalesce((regexp_matches(v, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') and try_cast(substr(v, 1, 10) as date) is not null), false)
union all
select page_no, pos, 'service_end_date' as field, v as raw_value from (select page_no, pos, json_extract_string(record, '$.service_end_date') as v from bill_pages) where v is not null and v <> '' and not coalesce((regexp_matches(v, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') and try_cast(substr(v, 1, 10) as date) is not null), false)
union all
select page_no, pos, 'current_charges' as field, v as raw_value from (select page_no, pos, json_extract_string(record, '$.current_charges') as v from bill_pages) where v is not null and v <> '' and not coalesce((regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') and try_cast(v as double) is not null), false)
union all
select page_no, pos, 'consumption_kwh' as field, v as raw_value from (select page_no, pos, json_extract_string(record, '$.consumption_kwh') as v from bill_pages) where v is not null and v <> '' and not coalesce((regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') and try_cast(v as double) is not null), false)
union all
select page_no, pos, 'kwh_charges' as field, v as raw_value from (select page_no, pos, json_extract_string(record, '$.kwh_charges') as v from bill_pages) where v is not null and v <> '' and not coalesce((regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') and try_cast(v as double) is not null), false)
union all
select page_no, pos, 'consumption_kw' as field, v as raw_value from (select page_no, pos, json_extract_string(record, '$.consumption_kw') as v from bill_pages) where v is not null and v <> '' and not coalesce((regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') and try_cast(v as double) is not null), false)
union all
select page_no, pos, 'kw_charges' as field, v as raw_value from (select page_no, pos, json_extract_string(record, '$.kw_charges') as v from bill_pages) where v is not null and v <> '' and not coalesce((regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') and try_cast(v as double) is not null), false)
union all
select page_no, pos, 'other_charges' as field, v as raw_value from (select page_no, pos, json_extract_string(record, '$.other_charges') as v from bill_pages) where v is not null and v <> '' and not coalesce((regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') and try_cast(v as double) is not null), false)
