-- Feed items the library load cannot use, with the reason.
select 'playlist' as feed, playlist_id, page_no, pos,
       case when not (coalesce(json_type(body, '$.track'), 'NULL') <> 'NULL') then 'null_track' else 'local' end as reason
from playlist_entries
where not (coalesce(json_type(body, '$.track'), 'NULL') <> 'NULL') or coalesce(json_extract_string(body, '$.is_local'), 'false') = 'true'
union all
select 'saved', null, page_no, pos, 'null_track' from saved_entries where not (coalesce(json_type(body, '$.track'), 'NULL') <> 'NULL')
union all
select 'played', null, page_no, pos, 'null_track' from play_entries where not (coalesce(json_type(body, '$.track'), 'NULL') <> 'NULL')
