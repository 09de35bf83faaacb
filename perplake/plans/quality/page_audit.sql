SELECT entity, count(*) AS pages, count(*) - count(items) AS broken_pages,
       count(*) FILTER (WHERE len(items) = 0) AS empty_pages, coalesce(sum(len(items)), 0)::BIGINT AS elements,
       (SELECT count(*) - count(id) FROM page_elements e WHERE e.entity = p.entity) AS keyless_elements,
       (SELECT count(DISTINCT id) FROM page_elements e WHERE e.entity = p.entity) AS records,
       coalesce(max(len(items)), 0) AS largest_page
FROM json_pages p GROUP BY entity
