-- The 22 declared not-null and unique rules over the bill and load models, with failure counts.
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
),
dev as (select b.development_name, b.borough, b.revenue_month,
       sum(consumption_kwh) as consumption_kwh, sum(consumption_kw) as consumption_kw,
       sum(current_charges) as current_charges, sum(kwh_charges) as kwh_charges,
       sum(kw_charges) as kw_charges, sum(other_charges) as other_charges,
       count(*) as bill_count, any_value(m.rate_class) as dominant_rate_class,
       avg(billing_days) as avg_billing_days
from bills b
left join (
    select development_name, borough, revenue_month,
           arg_min(rate_class, {'n': -n, 'c': rate_class}) as rate_class
    from (select development_name, borough, revenue_month, rate_class, count(*) as n
          from bills where development_name is not null and rate_class is not null
          group by all)
    group by all
) m on m.development_name = b.development_name and m.borough is not distinct from b.borough
     and m.revenue_month = b.revenue_month
where b.development_name is not null
group by b.development_name, b.borough, b.revenue_month),
bor as (select borough, revenue_month, sum(consumption_kwh) as consumption_kwh, sum(consumption_kw) as consumption_kw,
       sum(current_charges) as current_charges, sum(kwh_charges) as kwh_charges, sum(kw_charges) as kw_charges,
       sum(other_charges) as other_charges, count(distinct development_name) as development_count
from dev group by borough, revenue_month),
city as (select revenue_month, sum(consumption_kwh) as consumption_kwh, sum(consumption_kw) as consumption_kw,
       sum(current_charges) as current_charges, sum(kwh_charges) as kwh_charges, sum(kw_charges) as kw_charges,
       sum(other_charges) as other_charges, sum(development_count)::bigint as development_count
from bor group by revenue_month),
g as (select substr(archive, 1, 4) || '-' || substr(archive, 5, 2) as year_month,
       avg(load_mw) as avg_load_mw, max(load_mw) as max_load_mw
from grid_readings
where zone_name = 'N.Y.C.'
  and substr(archive, 1, 4) || '-' || substr(archive, 5, 2) between '2010-01' and '2025-12'
group by 1),
j as (select coalesce(c.revenue_month, cast(g.year_month || '-01' as date)) as revenue_month,
             c.consumption_kwh as bills_kwh, g.avg_load_mw as grid_avg_load_mw
      from city c full outer join g on c.revenue_month = cast(g.year_month || '-01' as date)),
b as (select arg_min(bills_kwh, revenue_month) filter (where bills_kwh is not null) as bb,
             arg_min(grid_avg_load_mw, revenue_month) filter (where grid_avg_load_mw is not null) as gb from j),
l as (select j.*, lag(bills_kwh, 12) over (order by revenue_month) as pb, lag(grid_avg_load_mw, 12) over (order by revenue_month) as pg from j),
cvg as (select revenue_month, bills_kwh, grid_avg_load_mw,
       case when bb <> 0 then round(bills_kwh / bb * 100, 2) end as bills_index,
       case when gb <> 0 then round(grid_avg_load_mw / gb * 100, 2) end as grid_index,
       case when pb <> 0 then round((bills_kwh / pb - 1) * 100, 2) end as bills_yoy_pct,
       case when pg <> 0 then round((grid_avg_load_mw / pg - 1) * 100, 2) end as grid_yoy_pct
from l, b),
panel as (select *, lag(consumption_kwh, 1) over w as lag_1_kwh from dev
          window w as (partition by development_name order by revenue_month, borough asc nulls last)),
ml as (select cast(year_month || '-01' as date) as revenue_month, avg_load_mw from g)
select table_name, column_name, check_name, failures, failures = 0 as passed from (
select 'bills_staged' as table_name, 'bill_id' as column_name, 'not_null' as check_name, (select count(*) from bills where bill_id is null) as failures
union all
select 'bills_staged' as table_name, 'bill_id' as column_name, 'unique' as check_name, (select count(*) from (select bill_id from bills where bill_id is not null group by bill_id having count(*) > 1)) as failures
union all
select 'bills_staged' as table_name, 'development_name' as column_name, 'not_null' as check_name, (select count(*) from bills where development_name is null) as failures
union all
select 'bills_staged' as table_name, 'revenue_month' as column_name, 'not_null' as check_name, (select count(*) from bills where revenue_month is null) as failures
union all
select 'bills_staged' as table_name, 'consumption_kwh' as column_name, 'not_null' as check_name, (select count(*) from bills where consumption_kwh is null) as failures
union all
select 'monthly_load' as table_name, 'revenue_month' as column_name, 'not_null' as check_name, (select count(*) from ml where revenue_month is null) as failures
union all
select 'monthly_load' as table_name, 'revenue_month' as column_name, 'unique' as check_name, (select count(*) from (select revenue_month from ml where revenue_month is not null group by revenue_month having count(*) > 1)) as failures
union all
select 'monthly_load' as table_name, 'avg_load_mw' as column_name, 'not_null' as check_name, (select count(*) from ml where avg_load_mw is null) as failures
union all
select 'development_monthly' as table_name, 'development_name' as column_name, 'not_null' as check_name, (select count(*) from dev where development_name is null) as failures
union all
select 'development_monthly' as table_name, 'revenue_month' as column_name, 'not_null' as check_name, (select count(*) from dev where revenue_month is null) as failures
union all
select 'development_monthly' as table_name, 'consumption_kwh' as column_name, 'not_null' as check_name, (select count(*) from dev where consumption_kwh is null) as failures
union all
select 'borough_monthly' as table_name, 'borough' as column_name, 'not_null' as check_name, (select count(*) from bor where borough is null) as failures
union all
select 'borough_monthly' as table_name, 'revenue_month' as column_name, 'not_null' as check_name, (select count(*) from bor where revenue_month is null) as failures
union all
select 'citywide_monthly' as table_name, 'revenue_month' as column_name, 'not_null' as check_name, (select count(*) from city where revenue_month is null) as failures
union all
select 'citywide_monthly' as table_name, 'revenue_month' as column_name, 'unique' as check_name, (select count(*) from (select revenue_month from city where revenue_month is not null group by revenue_month having count(*) > 1)) as failures
union all
select 'development_panel' as table_name, 'development_name' as column_name, 'not_null' as check_name, (select count(*) from panel where development_name is null) as failures
union all
select 'development_panel' as table_name, 'revenue_month' as column_name, 'not_null' as check_name, (select count(*) from panel where revenue_month is null) as failures
union all
select 'development_panel' as table_name, 'consumption_kwh' as column_name, 'not_null' as check_name, (select count(*) from panel where consumption_kwh is null) as failures
union all
select 'borough_yoy' as table_name, 'borough' as column_name, 'not_null' as check_name, (select count(*) from bor where borough is null) as failures
union all
select 'borough_yoy' as table_name, 'revenue_month' as column_name, 'not_null' as check_name, (select count(*) from bor where revenue_month is null) as failures
union all
select 'citywide_vs_grid' as table_name, 'revenue_month' as column_name, 'not_null' as check_name, (select count(*) from cvg where revenue_month is null) as failures
union all
select 'citywide_vs_grid' as table_name, 'revenue_month' as column_name, 'unique' as check_name, (select count(*) from (select revenue_month from cvg where revenue_month is not null group by revenue_month having count(*) > 1)) as failures
)
