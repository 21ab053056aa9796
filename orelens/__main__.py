from orelens.cli import main

main()
