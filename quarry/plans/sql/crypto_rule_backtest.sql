-- The rule backtest on hourly crypto prices per coin.
with c as (select coin_id, price_ts, arg_max_null(price, {'f': fetched_at, 'n': price is not null, 'p': coalesce(price, '-inf'::double)}) as price
from (select coin_id, fetched_at, make_timestamp(cast(pt[1] as bigint) * 1000) as price_ts, pt[2] as price
      from (select coin_id, fetched_at, unnest(from_json(json_extract(body, '$.prices'), '[["DOUBLE"]]')) as pt
            from coin_quotes))
where price_ts is not null
group by coin_id, price_ts),
s as (select coin_id, price_ts, price as close,
       case when count(price) over w20 = 20 then avg(price) over w20 end as sma_20,
       price - lag(price, 10) over w as momentum_10,
       coalesce(price - lag(price) over w, 0) as d,
       row_number() over w as rn,
       last_value(price ignore nulls) over (w rows between unbounded preceding and current row) as q
from c
window w as (partition by coin_id order by price_ts),
       w20 as (partition by coin_id order by price_ts rows between 19 preceding and current row)),
r as (select coin_id, price_ts, close, sma_20, momentum_10,
       case when rn >= 14 then 100 - 100 / (1 + avg(greatest(d, 0)) over w14 / (avg(greatest(-d, 0)) over w14 + 1e-10)) end as rsi_14,
       case when lag(q) over w <> 0 then q / lag(q) over w - 1 end as returns
from s
window w as (partition by coin_id order by price_ts),
       w14 as (partition by coin_id order by price_ts rows between 13 preceding and current row)),
p as (select *, (lag(case when rsi_14 < 40 and close > sma_20 then 1
                          when rsi_14 > 60 and close < sma_20 then -1 else 0 end) over
                     (partition by coin_id order by price_ts))::integer as position
from r),
x as (select *, position * returns as strategy_returns from p)
select coin_id, coalesce(sum(strategy_returns), 0) as total_return,
       case when count(strategy_returns) >= 2 then avg(strategy_returns) / (stddev_samp(strategy_returns) + 1e-10) * sqrt(252) end as sharpe_ratio,
       product(1 + coalesce(strategy_returns, 0)) as final_cum_strategy,
       product(1 + coalesce(returns, 0)) as final_cum_market
from x group by coin_id
