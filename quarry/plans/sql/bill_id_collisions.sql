-- Billing-account ids on more than one bill line.
with bills as (with ranked as (
    select record, row_number() over (order by page_no, pos) - 1 as idx
    from bill_pages
), f as (
    select
        coalesce(json_extract_string(record, '$.umis_bill_id'), 'None') || '-' || idx::varchar as bill_id,
        json_extract_string(record, '$.development_name') as development_name,
        json_extract_string(record, '$.borough') as borough,
        json_extract_string(record, '$.account_name') as account_name,
        json_extract_string(record, '$.location') as location,
        json_extract_string(record, '$.meter_amr') as meter_amr,
        json_extract_string(record, '$.meter_scope') as meter_scope,
        json_extract_string(record, '$.tds') as tds,
        json_extract_string(record, '$.edp') as edp,
        json_extract_string(record, '$.rc_code') as rc_code,
        json_extract_string(record, '$.funding_source') as funding_source,
        json_extract_string(record, '$.amp') as amp,
        json_extract_string(record, '$.vendor_name') as vendor_name,
        json_extract_string(record, '$.umis_bill_id') as umis_bill_id,
        json_extract_string(record, '$.revenue_month') as revenue_month,
        json_extract_string(record, '$.service_start_date') as service_start_date,
        json_extract_string(record, '$.service_end_date') as service_end_date,
        json_extract_string(record, '$.days') as days,
        json_extract_string(record, '$.meter_number') as meter_number,
        json_extract_string(record, '$.estimated') as estimated,
        json_extract_string(record, '$.current_charges') as current_charges,
        json_extract_string(record, '$.rate_class') as rate_class,
        json_extract_string(record, '$.bill_analyzed') as bill_analyzed,
        json_extract_string(record, '$.consumption_kwh') as consumption_kwh,
        json_extract_string(record, '$.kwh_charges') as kwh_charges,
        json_extract_string(record, '$.consumption_kw') as consumption_kw,
        json_extract_string(record, '$.kw_charges') as kw_charges,
        json_extract_string(record, '$.other_charges') as other_charges
    from ranked
)
select
    bill_id,
    nullif(development_name, '') as development_name,
    nullif(borough, '') as borough,
    nullif(account_name, '') as account_name,
    nullif(location, '') as location,
    nullif(meter_amr, '') as meter_amr,
    nullif(meter_scope, '') as meter_scope,
    case when regexp_full_match(tds, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         then try_cast(round(try_cast(tds as double)) as integer) end as tds,
    case when regexp_full_match(edp, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         then try_cast(round(try_cast(edp as double)) as integer) end as edp,
    nullif(rc_code, '') as rc_code,
    nullif(funding_source, '') as funding_source,
    nullif(amp, '') as amp,
    nullif(vendor_name, '') as vendor_name,
    case when regexp_full_match(umis_bill_id, '[+-]?[0-9]+') then try_cast(umis_bill_id as bigint)
         when regexp_full_match(umis_bill_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         then try_cast(round(try_cast(umis_bill_id as double)) as bigint) end as umis_bill_id,
    cast(revenue_month || '-01' as date) as revenue_month,
    case when regexp_matches(service_start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
         then try_cast(substr(service_start_date, 1, 10) as date) end as service_start_date,
    case when regexp_matches(service_end_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
         then try_cast(substr(service_end_date, 1, 10) as date) end as service_end_date,
    case when regexp_full_match(days, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         then try_cast(round(try_cast(days as double)) as integer) end as billing_days,
    nullif(meter_number, '') as meter_number,
    estimated = 'Y' as is_estimated,
    case when regexp_full_match(current_charges, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         then try_cast(current_charges as double) end as current_charges,
    nullif(rate_class, '') as rate_class,
    bill_analyzed = 'Yes' as is_bill_analyzed,
    case when regexp_full_match(consumption_kwh, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         then try_cast(consumption_kwh as double) end as consumption_kwh,
    case when regexp_full_match(kwh_charges, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         then try_cast(kwh_charges as double) end as kwh_charges,
    case when regexp_full_match(consumption_kw, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         then try_cast(consumption_kw as double) end as consumption_kw,
    case when regexp_full_match(kw_charges, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         then try_cast(kw_charges as double) end as kw_charges,
    case when regexp_full_match(other_charges, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         then try_cast(other_charges as double) end as other_charges,
    timestamp '2026-01-10 00:00:00' as loaded_at
from f
)
select umis_bill_id, count(*) as line_count, count(distinct revenue_month) as month_count,
       count(distinct development_name) as development_count
from bills where umis_bill_id is not null group by umis_bill_id having count(*) > 1
