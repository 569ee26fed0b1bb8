WITH RECURSIVE parents AS (
    SELECT document, min(first_citation) AS parent FROM lines WHERE document <> first_citation GROUP BY document
),
rooted(document, root, depth) AS (
    SELECT document, parent, 1 FROM parents WHERE parent NOT IN (SELECT document FROM parents)
    UNION ALL
    SELECT child.document, root, depth + 1 FROM rooted JOIN parents AS child ON child.parent = rooted.document
)
SELECT document AS document_reference, parent AS parent_document, root AS root_document, depth, root IS NULL AS in_cycle
FROM parents
LEFT JOIN rooted USING (document)
