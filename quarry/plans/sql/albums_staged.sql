-- One typed row per distinct album of the deduplicated tracks.
with pl as (
    select page_no as lp, pos as lq, json_extract_string(body, '$.id') as playlist_id from playlist_pages
), items as (
    select 0 as feed, coalesce(pl.lp, 4611686018427387904) as p0, coalesce(pl.lq, 1073741824) as p1,
           e.page_no as p2, e.pos as p3, e.playlist_id as p4, json_extract(e.body, '$.track') as track
    from playlist_entries e left join pl on pl.playlist_id = e.playlist_id
    where coalesce(json_type(e.body, '$.track'), 'NULL') <> 'NULL'
      and coalesce(json_extract_string(e.body, '$.is_local'), 'false') <> 'true'
    union all
    select 1, 0, 0, page_no, pos, '', json_extract(body, '$.track') from saved_entries where coalesce(json_type(body, '$.track'), 'NULL') <> 'NULL'
    union all
    select 2, 0, 0, page_no, pos, '', json_extract(body, '$.track') from play_entries where coalesce(json_type(body, '$.track'), 'NULL') <> 'NULL'
), ordered as (
    select json_extract_string(track, '$.id') as track_id, track,
           {'feed': feed, 'p0': p0, 'p1': p1, 'p2': p2, 'p3': p3, 'p4': p4} as ord
    from items
), dedup as (
    select track_id, arg_max(track, ord) as track, min(ord) as first_seen
    from ordered where track_id is not null group by track_id
), tracks as (
    select track_id,
           json_extract_string(track, '$.name') as track_name,
           json_extract_string(track, '$.album.id') as album_id,
           try_cast(json_extract(track, '$.duration_ms') as bigint) as duration_ms,
           try_cast(json_extract(track, '$.explicit') as boolean) as is_explicit,
           try_cast(json_extract(track, '$.popularity') as integer) as popularity,
           try_cast(json_extract(track, '$.track_number') as integer) as track_number,
           json_extract_string(track, '$.artists[0].id') as primary_artist_id,
           coalesce(list_transform(from_json(json_extract(track, '$.artists'), '[{"id":"VARCHAR","name":"VARCHAR"}]'), lambda x: x.id), []::varchar[]) as artist_ids,
           from_json(json_extract(track, '$.artists'), '[{"id":"VARCHAR","name":"VARCHAR"}]') as artists
    from dedup
), album_src as (
    select json_extract(track, '$.album') as album, first_seen from dedup
), albums as (
    select json_extract_string(a, '$.id') as album_id,
           json_extract_string(a, '$.name') as album_name,
           json_extract_string(a, '$.album_type') as album_type,
           json_extract_string(a, '$.release_date') as release_date_raw,
           json_extract_string(a, '$.release_date_precision') as release_date_precision,
           try_cast(json_extract(a, '$.total_tracks') as integer) as total_tracks,
           json_extract_string(a, '$.artists[0].id') as primary_artist_id
    from (select arg_max(album, first_seen) as a from album_src
          where json_extract_string(album, '$.id') is not null
          group by json_extract_string(album, '$.id'))
), credited as (
    select distinct unnest(artist_ids) as artist_id from tracks
), artists as (
    select p.artist_id, json_extract_string(p.body, '$.name') as artist_name,
           try_cast(json_extract(p.body, '$.popularity') as integer) as popularity,
           try_cast(json_extract(p.body, '$.followers.total') as bigint) as follower_count,
           json_extract_string(p.body, '$.genres[0]') as primary_genre,
           from_json(json_extract(p.body, '$.genres'), '["VARCHAR"]') as genres
    from artist_profiles p where p.artist_id in (select artist_id from credited where artist_id is not null)
), playlists as (
    select json_extract_string(body, '$.id') as playlist_id, json_extract_string(body, '$.name') as playlist_name,
           nullif(json_extract_string(body, '$.description'), '') as description,
           try_cast(json_extract(body, '$.public') as boolean) as is_public,
           try_cast(json_extract(body, '$.collaborative') as boolean) as is_collaborative,
           json_extract_string(body, '$.owner.id') as owner_id,
           json_extract_string(body, '$.images[0].url') as image_url
    from playlist_pages
), memberships as (
    select coalesce(playlist_id, 'None') || ':' || coalesce(json_extract_string(body, '$.track.id'), 'None') || ':'
               || coalesce(json_extract_string(body, '$.added_at'), 'None') as playlist_track_id,
           playlist_id, json_extract_string(body, '$.track.id') as track_id,
           try_cast(regexp_replace(json_extract_string(body, '$.added_at'), 'Z$', '') as timestamp) as added_at,
           json_extract_string(body, '$.added_by.id') as added_by_id
    from playlist_entries
    where coalesce(json_type(body, '$.track'), 'NULL') <> 'NULL' and coalesce(json_extract_string(body, '$.is_local'), 'false') <> 'true'
), saved as (
    select json_extract_string(body, '$.track.id') as saved_track_id, json_extract_string(body, '$.track.id') as track_id,
           try_cast(regexp_replace(json_extract_string(body, '$.added_at'), 'Z$', '') as timestamp) as added_at
    from saved_entries where coalesce(json_type(body, '$.track'), 'NULL') <> 'NULL'
), played as (
    select coalesce(json_extract_string(body, '$.track.id'), 'None') || ':' || coalesce(json_extract_string(body, '$.played_at'), 'None') as recently_played_id,
           json_extract_string(body, '$.track.id') as track_id,
           try_cast(regexp_replace(json_extract_string(body, '$.played_at'), 'Z$', '') as timestamp) as played_at
    from play_entries where coalesce(json_type(body, '$.track'), 'NULL') <> 'NULL'
), taa as (
    select t.track_id, t.track_name, t.duration_ms, t.is_explicit, t.popularity as track_popularity, t.album_id,
           al.album_name, al.album_type, al.release_date_raw,
           case when regexp_full_match(split_part(al.release_date_raw, '-', 1), '[0-9]+')
                then try_cast(split_part(al.release_date_raw, '-', 1) as integer) end as release_year,
           c.a.id as artist_id, c.a.name as artist_name, c.a.id = t.primary_artist_id as is_primary_artist,
           ar.popularity as artist_popularity, ar.follower_count as artist_follower_count,
           ar.primary_genre as artist_primary_genre
    from tracks t
    cross join lateral (select unnest(t.artists) as a) c
    left join albums al on al.album_id = t.album_id
    left join artists ar on ar.artist_id = c.a.id
), enriched as (
    select m.playlist_track_id, m.playlist_id, p.playlist_name, m.track_id, m.added_at,
           x.track_name, x.duration_ms, x.is_explicit, x.track_popularity, x.album_id, x.album_name, x.release_year,
           x.artist_id, x.artist_name, x.artist_primary_genre
    from memberships m
    join playlists p on p.playlist_id = m.playlist_id
    left join (select * from taa where is_primary_artist) x on x.track_id = m.track_id
), concentration as (
    select t.artist_id, t.artist_name, t.track_count, coalesce(r.playlist_count, 0) as playlist_count,
           a.popularity as artist_popularity, a.follower_count, a.primary_genre,
           round(t.track_count::double / sum(t.track_count) over (), 4) as pct_of_library_tracks
    from (select artist_id, artist_name, count(distinct track_id) as track_count from taa
          where is_primary_artist group by artist_id, artist_name) t
    left join (select artist_id, count(distinct playlist_id) as playlist_count from enriched
               where artist_id is not null group by artist_id) r on r.artist_id = t.artist_id
    left join artists a on a.artist_id = t.artist_id
), members as (
    select distinct playlist_id, track_id from enriched where track_id is not null
), sizes as (
    select playlist_id, count(*) as n from members group by playlist_id
), similarity as (
    select s.a as playlist_id_a, pa.playlist_name as playlist_name_a, s.b as playlist_id_b, pb.playlist_name as playlist_name_b,
           s.shared as shared_track_count, za.n as track_count_a, zb.n as track_count_b,
           round(s.shared::double / (za.n + zb.n - s.shared), 4) as jaccard_similarity
    from (select x.playlist_id as a, y.playlist_id as b, count(*) as shared
          from members x join members y on x.track_id = y.track_id and x.playlist_id < y.playlist_id
          group by 1, 2) s
    join sizes za on za.playlist_id = s.a join sizes zb on zb.playlist_id = s.b
    left join playlists pa on pa.playlist_id = s.a left join playlists pb on pb.playlist_id = s.b
), profile as (
    select s.playlist_id, p.playlist_name, p.is_public, s.track_count, s.unique_artist_count,
           round(s.unique_artist_count::double / s.track_count, 4) as artist_diversity_ratio,
           round(s.pop, 1) as avg_track_popularity, round(s.yr, 0) as avg_release_year,
           round(s.ex, 3) as explicit_share,
           t.top.artist_name as top_artist_name, t.top.n as top_artist_track_count,
           round(t.top.n::double / s.track_count, 4) as top_artist_share
    from (select playlist_id, count(*) as track_count, count(distinct artist_id) as unique_artist_count,
                 avg(track_popularity) as pop, avg(release_year) as yr,
                 avg(case when is_explicit then 1.0::double else 0.0::double end) as ex
          from enriched group by playlist_id) s
    join (select playlist_id, arg_min({'artist_name': artist_name, 'n': n},
                                      {'a': -n, 'b': artist_id is null, 'c': coalesce(artist_id, ''), 'd': coalesce(artist_name, '')}) as top
          from (select playlist_id, artist_id, artist_name, count(*) as n from enriched group by all)
          group by playlist_id) t on t.playlist_id = s.playlist_id
    left join playlists p on p.playlist_id = s.playlist_id
)
select * from albums
