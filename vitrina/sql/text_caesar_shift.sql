-- Letter-shift cipher of each message over the Latin or Russian alphabet.
WITH m AS (
  SELECT msg_id, msg, lower(trim(lang)) AS l,
    CASE mode WHEN 'encrypt' THEN 1 WHEN 'decrypt' THEN -1 END AS dir, step
  FROM cipher_messages
),
k AS (
  SELECT *, CAST(((step * dir) % 26 + 26) % 26 AS INTEGER) AS ke, CAST(((step * dir) % 32 + 32) % 32 AS INTEGER) AS kr FROM m
)
SELECT msg_id,
  CASE WHEN dir IS NULL OR step IS NULL THEN NULL
       WHEN l = 'en' THEN translate(msg, 'abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (substr('abcdefghijklmnopqrstuvwxyz', ke + 1) || substr('abcdefghijklmnopqrstuvwxyz', 1, ke)) || (substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ', ke + 1) || substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ', 1, ke)))
       WHEN l = 'ru' THEN translate(msg, 'абвгдежзийклмнопрстуфхцчшщъыьэюяАБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ', (substr('абвгдежзийклмнопрстуфхцчшщъыьэюя', kr + 1) || substr('абвгдежзийклмнопрстуфхцчшщъыьэюя', 1, kr)) || (substr('АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ', kr + 1) || substr('АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ', 1, kr)))
  END AS result
FROM k
