-- Typed observations; missing markers null, the largest value wins on repeats.
select series_id, cast(obs_date as date) as obs_date,
       max(case when regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') then try_cast(value as double) end) as value
from macro_points
where regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') and try_cast(obs_date as date) is not null
group by series_id, obs_date
