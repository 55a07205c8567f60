-- Close and volume of the proxies in use, over their three years.
SELECT kind, ticker, date, close, volume
FROM ({current_proxy_bars}) JOIN ({proxy_symbols}) ON symbol = ticker
WHERE date BETWEEN DATE '2021-02-01' AND DATE '2024-02-01'
