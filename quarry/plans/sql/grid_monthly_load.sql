-- Monthly mean and peak load of the N.Y.C. zone, month from the archive name.
select substr(archive, 1, 4) || '-' || substr(archive, 5, 2) as year_month,
       avg(load_mw) as avg_load_mw, max(load_mw) as max_load_mw
from grid_readings
where zone_name = 'N.Y.C.'
  and substr(archive, 1, 4) || '-' || substr(archive, 5, 2) between '2010-01' and '2025-12'
group by 1
