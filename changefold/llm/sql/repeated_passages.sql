-- Words that are inside 35 consecutive words which also occur elsewhere are removed.
with texts as (
    select doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words from documents
), words as (
    select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place, len(words) as n_words from texts
), passages as (
    select *, md5_number(string_agg(word, ' ') over ahead) as passage from words
    window ahead as (partition by doc_id order by place rows between current row and 34 following)
), judged as (
    select *, place + 34 <= n_words and count(*) over (partition by passage) > 1 as starts_repeat from passages
), marked as (
    select *, bool_or(starts_repeat) over (partition by doc_id order by place rows 34 preceding) as removed from judged
)
select doc_id, count(word) as n_words, count(word) filter (removed) as n_removed,
    sha256(coalesce(string_agg(word, ' ' order by place) filter (not removed), '')) as kept_sha256
from texts left join marked using (doc_id)
group by doc_id
