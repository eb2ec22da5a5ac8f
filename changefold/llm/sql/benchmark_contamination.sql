-- A document holds an item if it has 80% of the item's distinct five-word shingles.
-- An item of fewer words is its own single shingle.
with texts as (
    select 'document' as kind, doc_id as id, text from documents
    union all
    select 'item', item_id, text from benchmark
), split as (
    select kind, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') as words from texts
), widths as (
    select distinct least(len(words), 5) as width from split where kind = 'item' and len(words) > 0
), shingles as (
    select distinct kind, id,
        unnest([array_to_string(words[i:i + width - 1], ' ') for i in range(1, len(words) - width + 2)]) as shingle
    from split, widths
    where kind = 'document' or width = least(len(words), 5)
), items as (
    select id as item_id, shingle, count(*) over (partition by id) as size from shingles where kind = 'item'
), held as (
    select id as doc_id, item_id, count(*) / size as share
    from shingles join items using (shingle)
    where kind = 'document'
    group by id, item_id, size
    having 5 * count(*) >= 4 * size
)
select doc_id, count(share) > 0 as contaminated, count(share) as n_items, coalesce(max(share), 0) as containment
from documents left join held using (doc_id)
group by doc_id
