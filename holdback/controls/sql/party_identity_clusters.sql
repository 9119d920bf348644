WITH RECURSIVE marks AS {party_marks}, links AS (
    SELECT one.party_id, other.party_id AS other_id
    FROM marks AS one JOIN marks AS other USING (name)
    UNION
    SELECT one.party_id, other.party_id
    FROM marks AS one JOIN marks AS other USING (tax_id)
    WHERE tax_id NOT IN ('0', '9999999999')
), reachable AS (
    SELECT party_id, party_id AS other_id FROM parties
    UNION
    SELECT reachable.party_id, links.other_id
    FROM reachable JOIN links ON links.party_id = reachable.other_id
)
SELECT party_id, min(other_id) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY party_id
