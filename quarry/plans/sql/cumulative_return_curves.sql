-- Growth-of-one curves of the rule strategy and of holding.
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
where rn = 1),
s as (select symbol, bar_ts, close as close,
       case when count(close) over w20 = 20 then avg(close) over w20 end as sma_20,
       close - lag(close, 10) over w as momentum_10,
       coalesce(close - lag(close) over w, 0) as d,
       row_number() over w as rn,
       last_value(close ignore nulls) over (w rows between unbounded preceding and current row) as q
from c
window w as (partition by symbol order by bar_ts),
       w20 as (partition by symbol order by bar_ts rows between 19 preceding and current row)),
r as (select symbol, bar_ts, close, sma_20, momentum_10,
       case when rn >= 14 then 100 - 100 / (1 + avg(greatest(d, 0)) over w14 / (avg(greatest(-d, 0)) over w14 + 1e-10)) end as rsi_14,
       case when lag(q) over w <> 0 then q / lag(q) over w - 1 end as returns
from s
window w as (partition by symbol order by bar_ts),
       w14 as (partition by symbol order by bar_ts rows between 13 preceding and current row)),
p as (select *, (lag(case when rsi_14 < 40 and close > sma_20 then 1
                          when rsi_14 > 60 and close < sma_20 then -1 else 0 end) over
                     (partition by symbol order by bar_ts))::integer as position
from r),
x as (select *, position * returns as strategy_returns from p)
select symbol, bar_ts, position, strategy_returns,
       product(1 + coalesce(strategy_returns, 0)) over (partition by symbol order by bar_ts rows between unbounded preceding and current row) as cum_strategy,
       product(1 + coalesce(returns, 0)) over (partition by symbol order by bar_ts rows between unbounded preceding and current row) as cum_market
from x
