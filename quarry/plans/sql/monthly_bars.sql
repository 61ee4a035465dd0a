-- One bar per symbol and calendar month.
with c as (select symbol, bar_ts, open, high, low, close, volume, ingested_at from (
    select *, row_number() over (partition by symbol, bar_ts
        order by ingested_at desc, close is not null desc, close desc, open desc nulls last,
                 high desc nulls last, low desc nulls last, volume desc nulls last) as rn
    from (select symbol, bar_ts,
                 case when isnan(open) then null else open end as open,
                 case when isnan(high) then null else high end as high,
                 case when isnan(low) then null else low end as low,
                 case when isnan(close) then null else close end as close,
                 volume, ingested_at
          from price_bars))
where rn = 1)
select symbol, cast(date_trunc('month', bar_ts) as date) as bar_start,
       arg_min_null(open, bar_ts) as open, max(high) as high, min(low) as low, arg_max_null(close, bar_ts) as close,
       sum(volume) as volume, count(*) as bar_count
from c group by all
