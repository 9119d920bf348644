-- How the tax return names each type of party.
SELECT * FROM (VALUES ('J', 'JURIDICA'), ('N', 'NATURAL'), ('F', 'POR DETERMINAR'))
    AS classes(party_type, party_class)
