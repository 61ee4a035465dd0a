-- One price per coin and point in time; the latest fetch wins.
select coin_id, price_ts, arg_max_null(price, {'f': fetched_at, 'n': price is not null, 'p': coalesce(price, '-inf'::double)}) as price
from (select coin_id, fetched_at, make_timestamp(cast(pt[1] as bigint) * 1000) as price_ts, pt[2] as price
      from (select coin_id, fetched_at, unnest(from_json(json_extract(body, '$.prices'), '[["DOUBLE"]]')) as pt
            from coin_quotes))
where price_ts is not null
group by coin_id, price_ts
