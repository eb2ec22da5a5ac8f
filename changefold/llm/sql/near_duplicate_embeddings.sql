-- Vectors with a cosine of 0.95 or more are linked. A class is named after its least id.
with recursive usable as (
    select vec_id, embedding::double[] as vector from embeddings
    where list_count(embedding) = len(embedding)
        and list_bool_and([isfinite(x) for x in embedding]) and list_bool_or([x <> 0 for x in embedding])
), links as (
    select a.vec_id, b.vec_id as other from usable a join usable b on a.vec_id <> b.vec_id
    where case when len(a.vector) = len(b.vector) then list_cosine_similarity(a.vector, b.vector) >= 0.95 end
), reached as (
    select vec_id, vec_id as origin from embeddings
    union
    select other, origin from reached join links using (vec_id) where origin < other
)
select vec_id, (select count(*) from links where links.vec_id = reached.vec_id) as n_links,
    min(origin) as component_id, vec_id = min(origin) as kept
from reached
group by vec_id
