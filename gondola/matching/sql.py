"""Brute-force DuckDB reference query for the store groups, over views named after the tables."""

STORE_IDENTITY_GROUPS = """
WITH RECURSIVE members AS (
    SELECT sk_estabelecimento AS id, cd_rede, cd_filial, nullif(lower(trim(nu_telefone, ' ')), '') AS phone,
        nullif(lower(trim(ds_endereco, ' ')), '') AS street, nullif(lower(trim(nu_endereco, ' ')), '') AS door
    FROM d_estabelecimento WHERE sk_estabelecimento > 0
),
links AS (
    SELECT a.id AS one, b.id AS other FROM members a JOIN members b USING (cd_rede, cd_filial)
    UNION ALL SELECT a.id, b.id FROM members a JOIN members b USING (phone)
    UNION ALL SELECT a.id, b.id FROM members a JOIN members b USING (street, door)
),
reached AS (
    SELECT id, id AS target FROM members
    UNION
    SELECT id, other FROM reached JOIN links ON one = target
)
SELECT id AS sk_estabelecimento, min(target) AS group_key, count(*) AS group_size FROM reached GROUP BY id"""
