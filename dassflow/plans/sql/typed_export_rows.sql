-- Valid export lines as typed rows. Field positions (1-based): response_id 1, submitted_at 2, then Q{j}A, Q{j}I, Q{j}E for
-- j = 1..42 at 3j, 3j+1, 3j+2, TIPI1..10 at 129..138, then country .. client_version at 139..159.
valid AS (SELECT file_name, line_no, f FROM export_classified WHERE kind = 'data' AND reason IS NULL),
typed_exports AS (
  SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
    TRY_CAST(NULLIF(f[1], '') AS BIGINT) AS response_id,
    timezone('UTC', try_strptime(NULLIF(f[2], ''), '%Y-%m-%d %H:%M:%S')) AS submitted_at,
    list_transform(range(1, 43), lambda j: TRY_CAST(NULLIF(f[3 * j], '') AS INTEGER)) AS answers,
    list_transform(range(1, 43), lambda j: TRY_CAST(NULLIF(f[3 * j + 1], '') AS INTEGER)) AS shown_at,
    list_transform(range(1, 43), lambda j: TRY_CAST(NULLIF(f[3 * j + 2], '') AS INTEGER)) AS elapsed_ms,
    list_transform(range(129, 139), lambda k: TRY_CAST(NULLIF(f[k], '') AS INTEGER)) AS tipi,
    NULLIF(f[139], '') AS country,
    TRY_CAST(NULLIF(f[140], '') AS INTEGER) AS source,
    TRY_CAST(NULLIF(f[141], '') AS INTEGER) AS introelapse,
    TRY_CAST(NULLIF(f[142], '') AS INTEGER) AS testelapse,
    TRY_CAST(NULLIF(f[143], '') AS INTEGER) AS surveyelapse,
    TRY_CAST(NULLIF(f[144], '') AS INTEGER) AS education,
    TRY_CAST(NULLIF(f[145], '') AS INTEGER) AS urban,
    TRY_CAST(NULLIF(f[146], '') AS INTEGER) AS gender,
    TRY_CAST(NULLIF(f[147], '') AS INTEGER) AS engnat,
    TRY_CAST(NULLIF(f[148], '') AS INTEGER) AS age,
    TRY_CAST(NULLIF(f[149], '') AS INTEGER) AS screensize,
    TRY_CAST(NULLIF(f[150], '') AS INTEGER) AS uniquenetworklocation,
    TRY_CAST(NULLIF(f[151], '') AS INTEGER) AS hand,
    TRY_CAST(NULLIF(f[152], '') AS INTEGER) AS religion,
    TRY_CAST(NULLIF(f[153], '') AS INTEGER) AS orientation,
    TRY_CAST(NULLIF(f[154], '') AS INTEGER) AS race,
    TRY_CAST(NULLIF(f[155], '') AS INTEGER) AS voted,
    TRY_CAST(NULLIF(f[156], '') AS INTEGER) AS married,
    TRY_CAST(NULLIF(f[157], '') AS INTEGER) AS familysize,
    NULLIF(f[158], '') AS major,
    NULLIF(f[159], '') AS client_version
  FROM valid
)
